-- Current rating per (user, movie): latest timestamp, ties to the greater rating.
SELECT userId, movieId, rating, "timestamp" FROM (
  SELECT *, row_number() OVER (PARTITION BY userId, movieId ORDER BY "timestamp" DESC, rating DESC) AS rn
  FROM ratings
  WHERE userId IS NOT NULL AND movieId IS NOT NULL AND rating IS NOT NULL AND "timestamp" IS NOT NULL)
WHERE rn = 1
