-- Every (rating row, tag row) of the same user and movie with the signed lag.
SELECT r.userId, r.movieId, r.rating, r."timestamp" AS rating_ts, t.tag, t."timestamp" AS tag_ts,
       t."timestamp" - r."timestamp" AS timeDiff
FROM ratings r JOIN tags t ON r.userId = t.userId AND r.movieId = t.movieId
