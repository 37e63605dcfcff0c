-- Each tags row with the last rating of its pair up to the time of the tag.
WITH given AS (
    SELECT userId, movieId, timestamp AS rating_ts, max(rating) AS rating
    FROM ratings WHERE rating IS NOT NULL AND timestamp IS NOT NULL GROUP BY ALL)
SELECT t.userId, t.movieId, t.tag, t.timestamp AS tag_ts, g.rating, g.rating_ts
FROM tags t ASOF LEFT JOIN given g
  ON t.userId = g.userId AND t.movieId = g.movieId AND t.timestamp >= g.rating_ts
