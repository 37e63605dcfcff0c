-- The 2,000 terms with the highest total count over training rows, indexed by term order.
WITH train AS (
  SELECT t.tag FROM tags t JOIN ratings r ON t.userId = r.userId AND t.movieId = r.movieId
  WHERE t.tag IS NOT NULL AND r.rating IS NOT NULL
    AND CAST(('0x' || substr(md5('42|' || t.userId || '|' || t.movieId || '|' || t."timestamp" || '|' || t.tag), 1, 8)) AS UBIGINT) > 858993459),
toks AS (SELECT regexp_extract_all(lower(tag), '[\p{L}\p{N}_]{2,}') AS tk FROM train),
terms AS (SELECT unnest(list_concat(tk, [tk[i] || ' ' || tk[i + 1] FOR i IN range(1, len(tk))])) AS term FROM toks),
tf AS (SELECT term, count(*) AS tf FROM terms GROUP BY term ORDER BY tf DESC, term LIMIT 2000)
SELECT term, tf, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS idx FROM tf
