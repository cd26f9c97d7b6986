-- Pairs that carry both verdicts in one dataset; copies count once.
WITH rows_once AS (
  SELECT DISTINCT dataset, left_id, right_id, row_order, verified
  FROM link_pairs WHERE verified IS NOT NULL
)
SELECT dataset, left_id, right_id,
       count(*) FILTER (WHERE verified) AS true_rows,
       count(*) FILTER (WHERE NOT verified) AS false_rows,
       min(row_order) AS first_row_order,
       max(row_order) AS last_row_order,
       arg_max(verified, row_order) AS last_verdict
FROM rows_once
GROUP BY dataset, left_id, right_id
HAVING count(*) FILTER (WHERE verified) > 0 AND count(*) FILTER (WHERE NOT verified) > 0
