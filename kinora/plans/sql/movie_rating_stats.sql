-- Per movie in ratings: rated rows, mean, good ratings and title.
SELECT s.movieId, m.title, s.n_ratings, s.mean_rating, s.n_good
FROM (SELECT movieId, count(rating) AS n_ratings, avg(rating) AS mean_rating,
             count(*) FILTER (WHERE rating >= 4.0) AS n_good
      FROM ratings GROUP BY movieId) s
LEFT JOIN movies m ON s.movieId = m.movieId
