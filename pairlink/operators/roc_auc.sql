-- Exact ROC area per matcher and dataset (trapezoids; ties count one half).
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
), groups_ AS (SELECT DISTINCT matcher, dataset, K FROM cum)
SELECT matcher, dataset, CAST(max(P) AS BIGINT) AS links, CAST(max(N) AS BIGINT) AS non_links,
       CASE WHEN max(P) * max(N) > 0
            THEN sum(neg * (cum_pos - pos / 2.0)) / CAST(max(P) * max(N) AS DOUBLE) END AS roc_auc
FROM cum
GROUP BY matcher, dataset
