-- Headline figures of raw ratings and tags in one row.
SELECT
  (SELECT count(*) FROM ratings) AS ratingsCount,
  (SELECT count(*) FROM tags) AS tagsCount,
  (SELECT count(*) FROM (SELECT DISTINCT movieId FROM ratings)) AS filmsUnique,
  (SELECT count(*) FROM (SELECT DISTINCT userId FROM ratings)) AS usersUnique,
  (SELECT count(*) FROM ratings WHERE rating >= 4.0) AS goodRating,
  (SELECT avg(CAST(t."timestamp" AS DOUBLE) - CAST(r."timestamp" AS DOUBLE))
     FROM ratings r JOIN tags t ON r.userId = t.userId AND r.movieId = t.movieId) AS timeDifference,
  (SELECT avg(m) FROM (SELECT avg(rating) AS m FROM ratings GROUP BY userId)) AS avgRating
