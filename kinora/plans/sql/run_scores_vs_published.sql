-- Each run's score from the logs beside the score that its own result file reports.
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, model, task, item_id ORDER BY logged_at DESC) AS rn FROM predictions) WHERE rn = 1),
h AS (SELECT run_id, model, task, CASE WHEN prediction = answer THEN 1 ELSE 0 END AS hit,
             CASE WHEN task = 'picture_choice_ru' THEN 100.0 ELSE 1.0 END AS scale FROM cur),
logged AS (SELECT run_id, model, task, count(*) AS n, any_value(scale) * sum(hit) / count(*) AS score FROM h GROUP BY run_id, model, task),
docs AS (SELECT path AS source_file, content, nullif(regexp_extract(substr(path, strpos(path, 'logs/') + 5), '^([^/]+)/', 1), '') AS model,
                regexp_extract(path, '([^/]*)_results\.json$', 1) AS stamp
         FROM run_reports WHERE path LIKE '%\_results.json' ESCAPE '\' AND strpos(path, 'logs/') > 0),
tasks AS (SELECT *, unnest(json_keys(content, '$.results')) AS task FROM docs
          WHERE model IS NOT NULL AND json_type(content, '$.results') = 'OBJECT'),
published AS (SELECT model || '/' || stamp AS run_id, model, task, source_file,
                     TRY_CAST(json_extract_string(content, '$.results."' || task || '"."' ||
                         CASE WHEN task = 'picture_choice_ru' THEN 'gpt_eval_score,none' ELSE 'exact_match,none' END || '"') AS DOUBLE) AS published
              FROM tasks)
SELECT run_id, model, task, source_file, n, score, published,
       CASE WHEN abs(score - published) < 1e-9 THEN 0 ELSE score - published END AS difference
FROM logged FULL JOIN published USING (run_id, model, task)
