-- Per (model, task): current answers scored by exact match, with the sample standard error.
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY model, task, item_id ORDER BY logged_at DESC) AS rn FROM predictions) WHERE rn = 1),
h AS (SELECT model, task, CASE WHEN prediction = answer THEN 1 ELSE 0 END AS hit,
             CASE WHEN task = 'picture_choice_ru' THEN 100.0 ELSE 1.0 END AS scale FROM cur)
SELECT model, task, count(*) AS n, sum(hit) AS correct, any_value(scale) * sum(hit) / count(*) AS score,
       any_value(scale) * stddev_samp(hit) / sqrt(count(*)) AS stderr
FROM h GROUP BY model, task
