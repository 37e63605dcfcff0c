-- Score difference of each two models, with errors clustered by image.
WITH latest AS (
    SELECT task, model, item_id, arg_max((coalesce(prediction = answer, false))::int, logged_at) AS hit FROM predictions GROUP BY ALL),
pairs AS (
    SELECT a.task, a.model AS model_a, b.model AS model_b, a.hit - b.hit AS d,
           coalesce(q.imageId, 'item ' || a.item_id) AS image, CASE WHEN a.task = 'scene_qa_ru' THEN 1 ELSE 100 END AS scale
    FROM latest a JOIN latest b ON a.task = b.task AND a.item_id = b.item_id AND a.model < b.model
    LEFT JOIN qa_items q ON a.task = 'scene_qa_ru' AND q.item_id = a.item_id),
centred AS (SELECT *, d - avg(d) OVER (PARTITION BY task, model_a, model_b) AS e FROM pairs),
images AS (SELECT task, model_a, model_b, image, any_value(scale) AS scale, count(*) AS n, sum(d) AS d, sum(e) AS s FROM centred GROUP BY ALL),
errors AS (
    SELECT task, model_a, model_b, sum(n)::bigint AS n, any_value(scale) * sum(d) / sum(n) AS difference,
           CASE WHEN count(*) > 1 THEN any_value(scale) / sum(n) * sqrt(sum(s * s)) END AS e
    FROM images GROUP BY ALL),
rounded AS (SELECT *, CASE WHEN e < 1e-9 THEN 0 ELSE e END AS stderr FROM errors)
SELECT task, model_a, model_b, n, difference, stderr,
       CASE WHEN abs(difference) > 1.96 * stderr THEN CASE WHEN difference > 0 THEN model_a ELSE model_b END END AS better
FROM rounded
