-- Per item: models giving the gold answer against those agreeing on the commonest other one.
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY model, task, item_id ORDER BY logged_at DESC) AS rn FROM predictions) WHERE rn = 1),
items AS (SELECT 'scene_qa_ru' AS task, item_id, answer AS gold FROM qa_items
          UNION ALL SELECT 'picture_choice_ru', item_id, answer FROM choice_items),
a AS (SELECT task, item_id, gold, prediction FROM cur JOIN items USING (task, item_id)),
r AS (SELECT task, item_id, prediction AS rival, count(*) AS n_rival,
             row_number() OVER (PARTITION BY task, item_id ORDER BY count(*) DESC, prediction) AS rn
      FROM a WHERE prediction <> gold AND prediction <> '' GROUP BY task, item_id, prediction),
g AS (SELECT task, item_id, any_value(gold) AS gold, count(*) AS n_models, count_if(prediction = gold) AS n_gold
      FROM a GROUP BY task, item_id)
SELECT task, item_id, gold, n_models, n_gold, rival, coalesce(n_rival, 0) AS n_rival, coalesce(n_rival, 0) > n_gold AS suspect
FROM g LEFT JOIN (SELECT * FROM r WHERE rn = 1) USING (task, item_id)
