-- Current answers of each model and task by kind: right, empty, format, wordy or wrong.
WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY model, task, item_id ORDER BY logged_at DESC) AS rn FROM predictions) WHERE rn = 1),
f AS (SELECT *, trim(regexp_replace(lower(prediction), '[^\p{L}\p{M}\p{N}]+', ' ', 'g')) AS said,
             trim(regexp_replace(lower(answer), '[^\p{L}\p{M}\p{N}]+', ' ', 'g')) AS gold FROM cur),
c AS (SELECT model, task, CASE WHEN prediction = answer THEN 'right' WHEN prediction IS NULL OR said = '' THEN 'empty'
             WHEN said = gold THEN 'format'
             WHEN gold <> '' AND contains(' ' || said || ' ', ' ' || gold || ' ') THEN 'wordy' ELSE 'wrong' END AS cause FROM f)
SELECT model, task, count(*) AS n, count_if(cause = 'right') AS "right", count_if(cause = 'empty') AS empty,
       count_if(cause = 'format') AS format, count_if(cause = 'wordy') AS wordy, count_if(cause = 'wrong') AS wrong
FROM c GROUP BY model, task
