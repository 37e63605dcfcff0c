-- One answer per (model, task, item): the latest logged one.
SELECT model, task, item_id, prediction, answer, run_id, logged_at FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY model, task, item_id ORDER BY logged_at DESC) AS rn FROM predictions) WHERE rn = 1)
