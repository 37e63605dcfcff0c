-- Tags rows with no rating for the same user and movie.
SELECT t.userId, t.movieId, t.tag, t."timestamp"
FROM tags t
WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.userId = t.userId AND r.movieId = t.movieId)
