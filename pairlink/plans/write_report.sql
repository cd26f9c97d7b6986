-- Each stored model's report on its own training set, as a long table.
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
), own AS (
  SELECT p.* FROM predicted p JOIN link_models l ON l.model_id = p.model_id AND p.test_set = l.train_set
), counts AS (
  SELECT model_id,
         count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
         count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
         count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn
  FROM own GROUP BY model_id
), metrics AS (
  SELECT *, CASE WHEN (tp + fp) <> 0 THEN CAST(tp AS DOUBLE) / CAST(tp + fp AS DOUBLE) END AS precision, CASE WHEN (tp + fn) <> 0 THEN CAST(tp AS DOUBLE) / CAST(tp + fn AS DOUBLE) END AS recall,
         CASE WHEN (tp + tn + fp + fn) <> 0 THEN CAST(tp + tn AS DOUBLE) / CAST(tp + tn + fp + fn AS DOUBLE) END AS accuracy
  FROM counts
), parts AS (
  SELECT *, tp + fn AS pos, tn + fp AS neg,
         coalesce(CASE WHEN (tp + fp) <> 0 THEN CAST(tp AS DOUBLE) / CAST(tp + fp AS DOUBLE) END, 0.0) AS lp, coalesce(CASE WHEN (tp + fn) <> 0 THEN CAST(tp AS DOUBLE) / CAST(tp + fn AS DOUBLE) END, 0.0) AS lr,
         coalesce(CASE WHEN (tn + fn) <> 0 THEN CAST(tn AS DOUBLE) / CAST(tn + fn AS DOUBLE) END, 0.0) AS np_, coalesce(CASE WHEN (tn + fp) <> 0 THEN CAST(tn AS DOUBLE) / CAST(tn + fp AS DOUBLE) END, 0.0) AS nr,
         coalesce(CASE WHEN (tn + fp) <> 0 THEN CAST(fp AS DOUBLE) / CAST(tn + fp AS DOUBLE) END, 0.0) AS lfpr, coalesce(CASE WHEN (tp + fn) <> 0 THEN CAST(fn AS DOUBLE) / CAST(tp + fn AS DOUBLE) END, 0.0) AS nfpr
  FROM metrics
), wide AS (
  SELECT p.*, CASE WHEN (precision) + (recall) <> 0 THEN 2.0 * (precision) * (recall) / ((precision) + (recall)) END AS f1,
         CASE WHEN (pos + neg) <> 0 THEN CAST(pos * lp + neg * np_ AS DOUBLE) / CAST(pos + neg AS DOUBLE) END AS weighted_precision,
         CASE WHEN (pos + neg) <> 0 THEN CAST(pos * lr + neg * nr AS DOUBLE) / CAST(pos + neg AS DOUBLE) END AS weighted_recall,
         CASE WHEN (pos + neg) <> 0 THEN CAST(pos * coalesce(CASE WHEN (lp) + (lr) <> 0 THEN 2.0 * (lp) * (lr) / ((lp) + (lr)) END, 0.0) + neg * coalesce(CASE WHEN (np_) + (nr) <> 0 THEN 2.0 * (np_) * (nr) / ((np_) + (nr)) END, 0.0) AS DOUBLE) / CAST(pos + neg AS DOUBLE) END AS weighted_f1,
         CASE WHEN (pos + neg) <> 0 THEN CAST(pos * lfpr + neg * nfpr AS DOUBLE) / CAST(pos + neg AS DOUBLE) END AS weighted_fpr,
         l.intercept, l.w_title, l.w_artist, l.w_album, l.threshold
  FROM parts p JOIN link_models l ON l.model_id = p.model_id
)
SELECT model_id, 'weight' AS section, 'intercept' AS name, intercept AS value FROM wide
UNION ALL SELECT model_id, 'weight', 'title_sim', w_title FROM wide
UNION ALL SELECT model_id, 'weight', 'artist_sim', w_artist FROM wide
UNION ALL SELECT model_id, 'weight', 'album_sim', w_album FROM wide
UNION ALL SELECT model_id, 'threshold', 'threshold', threshold FROM wide
UNION ALL SELECT model_id, 'confusion', 'tp', CAST(tp AS DOUBLE) FROM wide
UNION ALL SELECT model_id, 'confusion', 'tn', CAST(tn AS DOUBLE) FROM wide
UNION ALL SELECT model_id, 'confusion', 'fp', CAST(fp AS DOUBLE) FROM wide
UNION ALL SELECT model_id, 'confusion', 'fn', CAST(fn AS DOUBLE) FROM wide
UNION ALL SELECT model_id, 'metric', 'accuracy', accuracy FROM wide
UNION ALL SELECT model_id, 'metric', 'precision', precision FROM wide
UNION ALL SELECT model_id, 'metric', 'recall', recall FROM wide
UNION ALL SELECT model_id, 'metric', 'f1', f1 FROM wide
UNION ALL SELECT model_id, 'metric', 'weighted_precision', weighted_precision FROM wide
UNION ALL SELECT model_id, 'metric', 'weighted_recall', weighted_recall FROM wide
UNION ALL SELECT model_id, 'metric', 'weighted_f1', weighted_f1 FROM wide
UNION ALL SELECT model_id, 'metric', 'weighted_fpr', weighted_fpr FROM wide
