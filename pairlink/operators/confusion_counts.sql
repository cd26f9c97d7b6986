-- TP, TN, FP, FN of each matcher's decisions per dataset, one row per score_id.
WITH once AS (SELECT DISTINCT * FROM matcher_scores), counts AS (
  SELECT matcher, dataset, count(*) AS n,
         count(*) FILTER (WHERE verified AND decision) AS tp,
         count(*) FILTER (WHERE NOT verified AND NOT decision) AS tn,
         count(*) FILTER (WHERE NOT verified AND decision) AS fp,
         count(*) FILTER (WHERE verified AND NOT decision) AS fn
  FROM once
  WHERE verified IS NOT NULL AND decision IS NOT NULL
  GROUP BY matcher, dataset
)
SELECT matcher, dataset, n, tp, tn, fp, fn FROM counts
