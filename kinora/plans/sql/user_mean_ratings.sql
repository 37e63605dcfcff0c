-- Per user: number of non-null ratings and their mean.
SELECT userId, count(rating) AS n_ratings, avg(rating) AS mean_rating
FROM ratings GROUP BY userId
