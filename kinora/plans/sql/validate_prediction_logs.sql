-- Each log row checked against its task's item table.
WITH gold AS (SELECT 'scene_qa_ru' AS task, item_id, answer AS gold FROM qa_items
              UNION ALL SELECT 'picture_choice_ru' AS task, item_id, answer AS gold FROM choice_items)
SELECT p.model, p.task, p.item_id, p.logged_at,
  CASE WHEN p.task NOT IN ('scene_qa_ru', 'picture_choice_ru') THEN 'unknown_task'
       WHEN g.item_id IS NULL THEN 'unknown_item'
       WHEN p.answer IS DISTINCT FROM g.gold THEN 'gold_mismatch' END AS reason
FROM predictions p LEFT JOIN gold g ON p.task = g.task AND p.item_id = g.item_id
