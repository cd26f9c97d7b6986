-- ROC and PR points of the 0/1 decision used as the score.
WITH once AS (SELECT DISTINCT * FROM matcher_scores), scored AS (
  SELECT matcher, dataset, CAST(decision AS DOUBLE) AS s, CAST(verified AS DOUBLE) AS y
  FROM once WHERE verified IS NOT NULL AND decision IS NOT NULL
), per_score AS (
  SELECT matcher, dataset, s,
         count(*) FILTER (WHERE y = 1.0) AS pos, count(*) FILTER (WHERE y <> 1.0) AS neg
  FROM scored GROUP BY ALL
), cum AS (
  SELECT *, sum(pos) OVER w AS cum_pos, sum(neg) OVER w AS cum_neg, row_number() OVER w AS point,
         sum(pos) OVER g AS P, sum(neg) OVER g AS N, count(*) OVER g AS K
  FROM per_score
  WINDOW w AS (PARTITION BY matcher, dataset ORDER BY s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         g AS (PARTITION BY matcher, dataset)
), groups_ AS (SELECT DISTINCT matcher, dataset, K FROM cum)
SELECT matcher, dataset, 'roc' AS curve, 0 AS point, NULL::DOUBLE AS threshold, 0.0::DOUBLE AS x, 0.0::DOUBLE AS y FROM groups_
UNION ALL SELECT matcher, dataset, 'roc', CAST(point AS INTEGER), s, coalesce(CASE WHEN (N) <> 0 THEN CAST(cum_neg AS DOUBLE) / CAST(N AS DOUBLE) END, 0.0), coalesce(CASE WHEN (P) <> 0 THEN CAST(cum_pos AS DOUBLE) / CAST(P AS DOUBLE) END, 0.0) FROM cum
UNION ALL SELECT matcher, dataset, 'roc', CAST(K + 1 AS INTEGER), NULL::DOUBLE, 1.0::DOUBLE, 1.0::DOUBLE FROM groups_
UNION ALL SELECT matcher, dataset, 'pr', 0, NULL::DOUBLE, 0.0::DOUBLE, 1.0::DOUBLE FROM groups_
UNION ALL SELECT matcher, dataset, 'pr', CAST(point AS INTEGER), s, coalesce(CASE WHEN (P) <> 0 THEN CAST(cum_pos AS DOUBLE) / CAST(P AS DOUBLE) END, 0.0), coalesce(CASE WHEN (cum_pos + cum_neg) <> 0 THEN CAST(cum_pos AS DOUBLE) / CAST(cum_pos + cum_neg AS DOUBLE) END, 0.0) FROM cum
