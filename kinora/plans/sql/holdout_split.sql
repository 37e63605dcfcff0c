-- Training pairs with the 80/20 flag from the MD5 of '42|userId|movieId|timestamp|tag'.
SELECT t.userId, t.movieId, t.tag, t."timestamp", r.rating,
       CAST(('0x' || substr(md5('42|' || t.userId || '|' || t.movieId || '|' || t."timestamp" || '|' || t.tag), 1, 8)) AS UBIGINT) <= 858993459 AS is_test
FROM tags t JOIN ratings r ON t.userId = r.userId AND t.movieId = r.movieId
WHERE t.tag IS NOT NULL AND r.rating IS NOT NULL
