-- Gold-letter check of every multiple-choice item.
SELECT item_id, answer, CAST(len(options) AS INTEGER) AS n_options,
  CASE WHEN answer IS NULL OR answer NOT IN ('A', 'B', 'C', 'D') THEN 'bad_letter'
       WHEN ascii(answer) - 64 > len(options) THEN 'out_of_range' END AS reason
FROM choice_items
