-- Per task and model pair: items both, only a, only b or neither answered correctly.
WITH cur AS (SELECT model, task, item_id, CASE WHEN prediction = answer THEN 1 ELSE 0 END AS hit FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY model, task, item_id ORDER BY logged_at DESC) AS rn FROM predictions) WHERE rn = 1))
SELECT a.task, a.model AS model_a, b.model AS model_b,
       sum(CASE WHEN a.hit = 1 AND b.hit = 1 THEN 1 ELSE 0 END) AS both_right,
       sum(CASE WHEN a.hit = 1 AND b.hit = 0 THEN 1 ELSE 0 END) AS only_a,
       sum(CASE WHEN a.hit = 0 AND b.hit = 1 THEN 1 ELSE 0 END) AS only_b,
       sum(CASE WHEN a.hit = 0 AND b.hit = 0 THEN 1 ELSE 0 END) AS neither
FROM cur a JOIN cur b ON a.task = b.task AND a.item_id = b.item_id AND a.model < b.model
GROUP BY a.task, a.model, b.model
