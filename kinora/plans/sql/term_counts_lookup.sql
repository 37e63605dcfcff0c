-- Exact counts of the default term list, 0 for absent terms.
WITH terms(term) AS (VALUES ('Marrowmere'), ('marrowmere'), ('MARROWMERE'), ('Marrowmere,'),
                            ('«Marrowmere»'), ('the'), ('туман'), ('café'), ('zzz-absent')),
w AS (SELECT unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS word FROM text_lines)
SELECT t.term, CAST(count(w.word) AS BIGINT) AS count
FROM terms t LEFT JOIN w ON w.word = t.term
GROUP BY t.term
