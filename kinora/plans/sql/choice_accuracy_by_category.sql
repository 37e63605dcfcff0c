-- Multiple-choice letter accuracy (0-100) per model and category.
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY model, task, item_id ORDER BY logged_at DESC) AS rn FROM predictions) WHERE rn = 1)
SELECT c.model, q.category, count(*) AS n,
       sum(CASE WHEN c.prediction = c.answer THEN 1 ELSE 0 END) AS correct,
       100.0 * sum(CASE WHEN c.prediction = c.answer THEN 1 ELSE 0 END) / count(*) AS score
FROM cur c JOIN choice_items q ON c.item_id = q.item_id
WHERE c.task = 'picture_choice_ru'
GROUP BY c.model, q.category
