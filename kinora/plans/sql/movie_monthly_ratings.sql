-- Ratings per movie and UTC calendar month of the rating time.
SELECT movieId,
       CAST(date_trunc('month', to_timestamp(floor("timestamp" / 86400) * 86400) AT TIME ZONE 'UTC') AS DATE) AS month,
       count(*) AS n_rows, count(rating) AS n_rated, avg(rating) AS mean_rating
FROM ratings WHERE "timestamp" IS NOT NULL
GROUP BY 1, 2
