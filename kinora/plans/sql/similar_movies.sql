-- The ten movies whose fans overlap most with those of each movie.
WITH latest AS (
    SELECT userId, movieId, arg_max(rating, (timestamp, rating)) AS rating
    FROM ratings WHERE rating IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL),
fans AS (SELECT userId, movieId, count(*) OVER (PARTITION BY movieId) AS fans FROM latest WHERE rating >= 4.0),
pairs AS (
    SELECT a.movieId, b.movieId AS similar_movieId, count(*) AS n_common, count(*) / (any_value(a.fans) + any_value(b.fans) - count(*)) AS similarity
    FROM fans a JOIN fans b ON a.userId = b.userId AND a.movieId <> b.movieId GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY movieId ORDER BY similarity DESC, n_common DESC, similar_movieId)::int AS rank FROM pairs)
SELECT r.movieId, rank, similar_movieId, title, n_common, similarity
FROM ranked r LEFT JOIN movies m ON m.movieId = r.similar_movieId WHERE rank <= 10
