-- Stored word counts read back: the same rows as the word count itself.
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS word FROM text_lines)
GROUP BY word
