-- Lower-cased word tokens (two or more letters, digits or underscores) of each distinct tag.
SELECT tag, regexp_extract_all(lower(tag), '[\p{L}\p{N}_]{2,}') AS tokens
FROM (SELECT DISTINCT tag FROM tags WHERE tag IS NOT NULL)
