-- Model-by-task scores with rank (ties share) and the best model marked.
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY model, task, item_id ORDER BY logged_at DESC) AS rn FROM predictions) WHERE rn = 1),
s AS (SELECT model, task, CASE WHEN task = 'picture_choice_ru' THEN 100.0 ELSE 1.0 END
             * sum(CASE WHEN prediction = answer THEN 1 ELSE 0 END) / count(*) AS score
      FROM cur GROUP BY model, task)
SELECT task, model, score, CAST(rank() OVER (PARTITION BY task ORDER BY score DESC NULLS LAST) AS INTEGER) AS rank,
       rank() OVER (PARTITION BY task ORDER BY score DESC NULLS LAST) = 1 AND score IS NOT NULL AS is_best
FROM s
