-- Open-question exact match per model and structural question type.
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY model, task, item_id ORDER BY logged_at DESC) AS rn FROM predictions) WHERE rn = 1)
SELECT c.model, q.types.structural AS structural, count(*) AS n,
       sum(CASE WHEN c.prediction = c.answer THEN 1 ELSE 0 END) AS correct,
       sum(CASE WHEN c.prediction = c.answer THEN 1 ELSE 0 END) / count(*) AS score
FROM cur c JOIN qa_items q ON c.item_id = q.item_id
WHERE c.task = 'scene_qa_ru'
GROUP BY c.model, q.types.structural
