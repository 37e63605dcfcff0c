-- Per word and file: occurrences, lines holding the word, and the first such line.
SELECT word, file_name, count(*) AS count, count(DISTINCT line_id) AS n_lines, min(line_no) AS first_line_no
FROM (SELECT file_name, line_id, line_no, unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS word FROM text_lines)
GROUP BY word, file_name
