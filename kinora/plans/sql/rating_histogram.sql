-- Rows per distinct rating value, null included.
SELECT rating, count(*) AS n FROM ratings GROUP BY rating
