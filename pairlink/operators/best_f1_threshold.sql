-- The threshold with the largest F1 per matcher and dataset; ties to the larger threshold.
WITH once AS (SELECT DISTINCT * FROM matcher_scores), scored AS (
  SELECT matcher, dataset, score AS s, CAST(verified AS DOUBLE) AS y
  FROM once
  WHERE verified IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)
), per_score AS (
  SELECT matcher, dataset, s,
         count(*) FILTER (WHERE y = 1.0) AS pos, count(*) FILTER (WHERE y <> 1.0) AS neg
  FROM scored GROUP BY ALL
), cum AS (
  SELECT *, sum(pos) OVER w AS cum_pos, sum(neg) OVER w AS cum_neg,
         row_number() OVER w AS point,
         sum(pos) OVER g AS P, sum(neg) OVER g AS N, count(*) OVER g AS K
  FROM per_score
  WINDOW w AS (PARTITION BY matcher, dataset ORDER BY s DESC
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         g AS (PARTITION BY matcher, dataset)
), groups_ AS (SELECT DISTINCT matcher, dataset, K FROM cum), summary AS (
  SELECT matcher, dataset, s AS threshold,
         coalesce(CASE WHEN (cum_pos + cum_neg) <> 0 THEN CAST(cum_pos AS DOUBLE) / CAST(cum_pos + cum_neg AS DOUBLE) END, 0.0) AS precision, coalesce(CASE WHEN (P) <> 0 THEN CAST(cum_pos AS DOUBLE) / CAST(P AS DOUBLE) END, 0.0) AS recall
  FROM cum
), summary_f AS (
  SELECT *, coalesce(CASE WHEN (precision) + (recall) <> 0 THEN 2.0 * (precision) * (recall) / ((precision) + (recall)) END, 0.0) AS f1 FROM summary
)
SELECT matcher, dataset, threshold, precision, recall, f1
FROM summary_f
QUALIFY row_number() OVER (PARTITION BY matcher, dataset ORDER BY f1 DESC, threshold DESC) = 1
