-- The first 300 items per task by item_id.
SELECT task, item_id, CAST(pos AS INTEGER) AS pos FROM (
  SELECT task, item_id, row_number() OVER (PARTITION BY task ORDER BY item_id) AS pos
  FROM (SELECT 'scene_qa_ru' AS task, item_id FROM qa_items
        UNION ALL SELECT 'picture_choice_ru' AS task, item_id FROM choice_items))
WHERE pos <= 300
