-- Confusion cells, link-class metrics and exact ROC area of every stored model on every dataset.
WITH usable AS (
  SELECT dataset, CAST(verified AS DOUBLE) AS label, title_sim, artist_sim, album_sim
  FROM link_pairs WHERE verified IS NOT NULL AND title_sim IS NOT NULL AND NOT isnan(title_sim) AND artist_sim IS NOT NULL AND NOT isnan(artist_sim) AND album_sim IS NOT NULL AND NOT isnan(album_sim)
), tagged AS (
  SELECT dataset AS test_set, * FROM usable
  UNION ALL SELECT 'all' AS test_set, * FROM usable
), scored AS (
  SELECT t.test_set, t.dataset, t.label, m.model_id,
         m.intercept + m.w_title * t.title_sim + m.w_artist * t.artist_sim + m.w_album * t.album_sim AS margin,
         m.threshold
  FROM tagged t, link_models m
), predicted AS (
  SELECT *, CASE WHEN 1.0 / (1.0 + exp(-margin)) > threshold THEN 1.0 ELSE 0.0 END AS prediction FROM scored
), own AS (SELECT * FROM predicted WHERE test_set = dataset),
counts AS (
  SELECT model_id, dataset, count(*) AS n,
         count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
         count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
         count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn
  FROM own GROUP BY model_id, dataset
), metrics AS (
  SELECT *, CASE WHEN (tp + fp) <> 0 THEN CAST(tp AS DOUBLE) / CAST(tp + fp AS DOUBLE) END AS precision, CASE WHEN (tp + fn) <> 0 THEN CAST(tp AS DOUBLE) / CAST(tp + fn AS DOUBLE) END AS recall,
         CASE WHEN (tp + tn + fp + fn) <> 0 THEN CAST(tp + tn AS DOUBLE) / CAST(tp + tn + fp + fn AS DOUBLE) END AS accuracy
  FROM counts
), per_margin AS (
  SELECT model_id, dataset, margin, count(*) FILTER (WHERE label = 1) AS pos,
         count(*) FILTER (WHERE label = 0) AS neg
  FROM own GROUP BY ALL
), cum AS (
  SELECT *, sum(pos) OVER (PARTITION BY model_id, dataset ORDER BY margin DESC
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_pos,
         sum(pos) OVER (PARTITION BY model_id, dataset) AS P, sum(neg) OVER (PARTITION BY model_id, dataset) AS N
  FROM per_margin
), auc AS (
  SELECT model_id, dataset, CASE WHEN max(P) * max(N) > 0
         THEN sum(neg * (cum_pos - pos / 2.0)) / CAST(max(P) * max(N) AS DOUBLE) END AS roc_auc
  FROM cum GROUP BY model_id, dataset
)
SELECT m.model_id, m.dataset, n, tp, tn, fp, fn, precision, recall, CASE WHEN (precision) + (recall) <> 0 THEN 2.0 * (precision) * (recall) / ((precision) + (recall)) END AS f1, accuracy, roc_auc
FROM metrics m LEFT JOIN auc a ON a.model_id = m.model_id AND a.dataset = m.dataset
