-- Scores on the first 300 items per task; unanswered subset items are misses.
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY model, task, item_id ORDER BY logged_at DESC) AS rn FROM predictions) WHERE rn = 1),
sub AS (SELECT task, item_id FROM (
  SELECT task, item_id, row_number() OVER (PARTITION BY task ORDER BY item_id) AS pos
  FROM (SELECT 'scene_qa_ru' AS task, item_id FROM qa_items
        UNION ALL SELECT 'picture_choice_ru' AS task, item_id FROM choice_items)) WHERE pos <= 300),
mt AS (SELECT DISTINCT model, task FROM predictions),
grid AS (SELECT mt.model, mt.task, sub.item_id FROM mt JOIN sub ON mt.task = sub.task),
h AS (SELECT g.model, g.task, CASE WHEN c.prediction = c.answer THEN 1 ELSE 0 END AS hit
      FROM grid g LEFT JOIN cur c ON g.model = c.model AND g.task = c.task AND g.item_id = c.item_id)
SELECT model, task, count(*) AS n, sum(hit) AS correct,
       CASE WHEN task = 'picture_choice_ru' THEN 100.0 ELSE 1.0 END * sum(hit) / count(*) AS score,
       CASE WHEN task = 'picture_choice_ru' THEN 100.0 ELSE 1.0 END * stddev_samp(hit) / sqrt(count(*)) AS stderr
FROM h GROUP BY model, task
