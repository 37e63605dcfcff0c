-- Every ratings row with the first failing check, or null when valid.
SELECT r.userId, r.movieId, r.rating, r."timestamp",
  CASE WHEN r.userId IS NULL OR r.movieId IS NULL OR r.rating IS NULL OR r."timestamp" IS NULL THEN 'missing_field'
       WHEN r.rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) THEN 'bad_rating'
       WHEN r.movieId NOT IN (SELECT movieId FROM movies) THEN 'unknown_movie'
  END AS reason
FROM ratings r
