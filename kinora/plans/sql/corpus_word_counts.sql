-- Every whitespace token (space, tab, LF, CR, FF) of the text lines with its count.
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS word FROM text_lines)
GROUP BY word
