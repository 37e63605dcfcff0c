-- Sessions of each user's ratings, split at gaps of more than a day.
WITH steps AS (
    SELECT *, coalesce(timestamp - lag(timestamp) OVER (PARTITION BY userId ORDER BY timestamp) > 86400, true) AS begins
    FROM ratings WHERE timestamp IS NOT NULL),
numbered AS (
    SELECT *, sum(begins::int) OVER (PARTITION BY userId ORDER BY timestamp ROWS UNBOUNDED PRECEDING) AS session FROM steps)
SELECT userId, min(timestamp) AS start_ts, max(timestamp) AS end_ts, count(*) AS n_ratings,
       count(DISTINCT movieId) AS n_movies, avg(rating) AS mean_rating
FROM numbered GROUP BY userId, session
