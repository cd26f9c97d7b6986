-- Link-class precision, recall, F1 and accuracy per matcher and dataset.
WITH once AS (SELECT DISTINCT * FROM matcher_scores), counts AS (
  SELECT matcher, dataset, count(*) AS n,
         count(*) FILTER (WHERE verified AND decision) AS tp,
         count(*) FILTER (WHERE NOT verified AND NOT decision) AS tn,
         count(*) FILTER (WHERE NOT verified AND decision) AS fp,
         count(*) FILTER (WHERE verified AND NOT decision) AS fn
  FROM once
  WHERE verified IS NOT NULL AND decision IS NOT NULL
  GROUP BY matcher, dataset
), metrics AS (
  SELECT *, CASE WHEN (tp + fp) <> 0 THEN CAST(tp AS DOUBLE) / CAST(tp + fp AS DOUBLE) END AS precision, CASE WHEN (tp + fn) <> 0 THEN CAST(tp AS DOUBLE) / CAST(tp + fn AS DOUBLE) END AS recall,
         CASE WHEN (tp + tn + fp + fn) <> 0 THEN CAST(tp + tn AS DOUBLE) / CAST(tp + tn + fp + fn AS DOUBLE) END AS accuracy
  FROM counts
)
SELECT matcher, dataset, precision, recall, CASE WHEN (precision) + (recall) <> 0 THEN 2.0 * (precision) * (recall) / ((precision) + (recall)) END AS f1, accuracy
FROM metrics
