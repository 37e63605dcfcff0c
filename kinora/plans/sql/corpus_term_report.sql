-- Exact count of the word Marrowmere, 0 when absent.
SELECT 'Marrowmere' AS term, CAST(count(*) AS BIGINT) AS count
FROM (SELECT unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS word FROM text_lines)
WHERE word = 'Marrowmere'
