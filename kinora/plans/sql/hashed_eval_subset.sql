-- 300 items per task with the smallest MD5 bucket of '42|<item_id>'.
SELECT task, item_id, h, CAST(pos AS INTEGER) AS pos FROM (
  SELECT task, item_id, h, row_number() OVER (PARTITION BY task ORDER BY h, item_id) AS pos
  FROM (SELECT task, item_id, CAST(CAST(('0x' || substr(md5('42|' || item_id), 1, 8)) AS UBIGINT) AS BIGINT) AS h
        FROM (SELECT 'scene_qa_ru' AS task, item_id FROM qa_items
              UNION ALL SELECT 'picture_choice_ru' AS task, item_id FROM choice_items)))
WHERE pos <= 300
