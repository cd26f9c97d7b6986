-- Matchers ranked by F1 of their decisions, with ROC area of their scores.
WITH once AS (SELECT DISTINCT * FROM matcher_scores), counts AS (
  SELECT matcher, count(*) AS n,
         count(*) FILTER (WHERE verified AND decision) AS tp,
         count(*) FILTER (WHERE NOT verified AND NOT decision) AS tn,
         count(*) FILTER (WHERE NOT verified AND decision) AS fp,
         count(*) FILTER (WHERE verified AND NOT decision) AS fn
  FROM once WHERE verified IS NOT NULL AND decision IS NOT NULL GROUP BY matcher
), m AS (
  SELECT matcher, n, CASE WHEN (tp + fp) <> 0 THEN CAST(tp AS DOUBLE) / CAST(tp + fp AS DOUBLE) END AS precision, CASE WHEN (tp + fn) <> 0 THEN CAST(tp AS DOUBLE) / CAST(tp + fn AS DOUBLE) END AS recall,
         CASE WHEN (tp + tn + fp + fn) <> 0 THEN CAST(tp + tn AS DOUBLE) / CAST(tp + tn + fp + fn AS DOUBLE) END AS accuracy FROM counts
), per_score AS (
  SELECT matcher, score AS s, count(*) FILTER (WHERE verified) AS pos, count(*) FILTER (WHERE NOT verified) AS neg
  FROM once WHERE verified IS NOT NULL AND score IS NOT NULL AND NOT isnan(score) GROUP BY ALL
), cum AS (
  SELECT *, sum(pos) OVER (PARTITION BY matcher ORDER BY s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_pos,
         sum(pos) OVER (PARTITION BY matcher) AS P, sum(neg) OVER (PARTITION BY matcher) AS N
  FROM per_score
), auc AS (
  SELECT matcher, CASE WHEN max(P) * max(N) > 0
         THEN sum(neg * (cum_pos - pos / 2.0)) / CAST(max(P) * max(N) AS DOUBLE) END AS roc_auc
  FROM cum GROUP BY matcher
), names AS (SELECT DISTINCT matcher FROM once), board AS (
  SELECT names.matcher, CAST(coalesce(m.n, 0) AS BIGINT) AS n, m.precision, m.recall,
         CASE WHEN (m.precision) + (m.recall) <> 0 THEN 2.0 * (m.precision) * (m.recall) / ((m.precision) + (m.recall)) END AS f1, m.accuracy, auc.roc_auc
  FROM names LEFT JOIN m ON names.matcher = m.matcher LEFT JOIN auc ON names.matcher = auc.matcher
)
SELECT CAST(row_number() OVER (ORDER BY f1 DESC NULLS LAST, matcher) AS INTEGER) AS rank_no,
       matcher, n, precision, recall, f1, accuracy, roc_auc
FROM board
