-- Activity per user found in ratings or tags.
WITH r AS (
  SELECT userId, count(*) AS n_ratings, count(DISTINCT movieId) AS n_movies,
         min("timestamp") AS first_ts, max("timestamp") AS last_ts
  FROM ratings GROUP BY userId),
t AS (SELECT userId, count(*) AS n_tags FROM tags GROUP BY userId)
SELECT coalesce(r.userId, t.userId) AS userId,
       coalesce(r.n_ratings, 0) AS n_ratings, coalesce(r.n_movies, 0) AS n_movies,
       r.first_ts, r.last_ts, coalesce(t.n_tags, 0) AS n_tags
FROM r FULL OUTER JOIN t ON r.userId = t.userId
