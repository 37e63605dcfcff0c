-- Every whitespace token (space, tab, LF, CR, FF) of the documents' text with its count.
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM documents)
GROUP BY word
