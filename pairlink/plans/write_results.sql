-- Precision, recall, accuracy and F-measure of each stored model on each dataset and the pool.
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
), counts AS (
  SELECT model_id, test_set, count(*) AS n,
         count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
         count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
         count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn
  FROM predicted  GROUP BY model_id, test_set
), metrics AS (
  SELECT *, CASE WHEN (tp + fp) <> 0 THEN CAST(tp AS DOUBLE) / CAST(tp + fp AS DOUBLE) END AS precision, CASE WHEN (tp + fn) <> 0 THEN CAST(tp AS DOUBLE) / CAST(tp + fn AS DOUBLE) END AS recall,
         CASE WHEN (tp + tn + fp + fn) <> 0 THEN CAST(tp + tn AS DOUBLE) / CAST(tp + tn + fp + fn AS DOUBLE) END AS accuracy
  FROM counts
)
SELECT CAST(l.sample_size AS DOUBLE) AS sample, l.train_set AS trainingdata, m.test_set AS testdata,
       m.model_id, m.precision, m.recall, m.accuracy, CASE WHEN (m.precision) + (m.recall) <> 0 THEN 2.0 * (m.precision) * (m.recall) / ((m.precision) + (m.recall)) END AS fmeasure
FROM metrics m JOIN link_models l ON l.model_id = m.model_id
