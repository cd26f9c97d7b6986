-- Class-size-weighted metrics; undefined ratios count as 0.
WITH once AS (SELECT DISTINCT * FROM matcher_scores), counts AS (
  SELECT matcher, dataset, count(*) AS n,
         count(*) FILTER (WHERE verified AND decision) AS tp,
         count(*) FILTER (WHERE NOT verified AND NOT decision) AS tn,
         count(*) FILTER (WHERE NOT verified AND decision) AS fp,
         count(*) FILTER (WHERE verified AND NOT decision) AS fn
  FROM once
  WHERE verified IS NOT NULL AND decision IS NOT NULL
  GROUP BY matcher, dataset
), parts AS (
  SELECT matcher, dataset, tp + fn AS pos, tn + fp AS neg,
         coalesce(CASE WHEN (tp + fp) <> 0 THEN CAST(tp AS DOUBLE) / CAST(tp + fp AS DOUBLE) END, 0.0) AS lp, coalesce(CASE WHEN (tp + fn) <> 0 THEN CAST(tp AS DOUBLE) / CAST(tp + fn AS DOUBLE) END, 0.0) AS lr,
         coalesce(CASE WHEN (tn + fn) <> 0 THEN CAST(tn AS DOUBLE) / CAST(tn + fn AS DOUBLE) END, 0.0) AS np_, coalesce(CASE WHEN (tn + fp) <> 0 THEN CAST(tn AS DOUBLE) / CAST(tn + fp AS DOUBLE) END, 0.0) AS nr,
         coalesce(CASE WHEN (tn + fp) <> 0 THEN CAST(fp AS DOUBLE) / CAST(tn + fp AS DOUBLE) END, 0.0) AS lfpr, coalesce(CASE WHEN (tp + fn) <> 0 THEN CAST(fn AS DOUBLE) / CAST(tp + fn AS DOUBLE) END, 0.0) AS nfpr
  FROM counts
), withf AS (
  SELECT *, coalesce(CASE WHEN (lp) + (lr) <> 0 THEN 2.0 * (lp) * (lr) / ((lp) + (lr)) END, 0.0) AS lf, coalesce(CASE WHEN (np_) + (nr) <> 0 THEN 2.0 * (np_) * (nr) / ((np_) + (nr)) END, 0.0) AS nf FROM parts
)
SELECT matcher, dataset,
       CASE WHEN (pos + neg) <> 0 THEN CAST(pos * lp + neg * np_ AS DOUBLE) / CAST(pos + neg AS DOUBLE) END AS weighted_precision,
       CASE WHEN (pos + neg) <> 0 THEN CAST(pos * lr + neg * nr AS DOUBLE) / CAST(pos + neg AS DOUBLE) END AS weighted_recall,
       CASE WHEN (pos + neg) <> 0 THEN CAST(pos * lf + neg * nf AS DOUBLE) / CAST(pos + neg AS DOUBLE) END AS weighted_f1,
       CASE WHEN (pos + neg) <> 0 THEN CAST(pos * lr + neg * nr AS DOUBLE) / CAST(pos + neg AS DOUBLE) END AS weighted_tpr,
       CASE WHEN (pos + neg) <> 0 THEN CAST(pos * lfpr + neg * nfpr AS DOUBLE) / CAST(pos + neg AS DOUBLE) END AS weighted_fpr
FROM withf
