-- Unigrams followed by adjacent bigrams of each distinct tag's word tokens.
SELECT tag, list_concat(tk, [tk[i] || ' ' || tk[i + 1] FOR i IN range(1, len(tk))]) AS terms
FROM (SELECT tag, regexp_extract_all(lower(tag), '[\p{L}\p{N}_]{2,}') AS tk
      FROM (SELECT DISTINCT tag FROM tags WHERE tag IS NOT NULL))
