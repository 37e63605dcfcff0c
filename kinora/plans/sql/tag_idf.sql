-- Smoothed IDF ln((1 + n) / (1 + df)) + 1 of each vocabulary term over the training rows.
WITH train AS (
  SELECT t.tag FROM tags t JOIN ratings r ON t.userId = r.userId AND t.movieId = r.movieId
  WHERE t.tag IS NOT NULL AND r.rating IS NOT NULL
    AND CAST(('0x' || substr(md5('42|' || t.userId || '|' || t.movieId || '|' || t."timestamp" || '|' || t.tag), 1, 8)) AS UBIGINT) > 858993459),
docs AS (SELECT row_number() OVER () AS rid,
                list_concat(tk, [tk[i] || ' ' || tk[i + 1] FOR i IN range(1, len(tk))]) AS terms
         FROM (SELECT regexp_extract_all(lower(tag), '[\p{L}\p{N}_]{2,}') AS tk FROM train)),
terms AS (SELECT rid, unnest(terms) AS term FROM docs),
tf AS (SELECT term, count(*) AS tf FROM terms GROUP BY term ORDER BY tf DESC, term LIMIT 2000),
vocab AS (SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS idx FROM tf),
df AS (SELECT term, count(DISTINCT rid) AS df FROM terms GROUP BY term),
n AS (SELECT count(*) AS n FROM docs)
SELECT v.term, v.idx, df.df, ln((1 + n.n) / (1 + df.df)) + 1 AS idf
FROM vocab v JOIN df ON v.term = df.term CROSS JOIN n
