-- Tags labelled with the rating of the same user and movie; null tags or ratings dropped.
SELECT t.userId, t.movieId, t.tag, t."timestamp", r.rating
FROM tags t JOIN ratings r ON t.userId = r.userId AND t.movieId = r.movieId
WHERE t.tag IS NOT NULL AND r.rating IS NOT NULL
