-- Margin, probability and decision of every complete pair under the stored first_n_1_2_1000 model.
WITH m AS (SELECT * FROM link_models WHERE model_name = 'first_n_1_2_1000' ORDER BY model_id LIMIT 1), scored AS (
  SELECT p.dataset, p.row_order, p.left_id, p.right_id, CAST(p.verified AS DOUBLE) AS label,
         m.intercept + m.w_title * p.title_sim + m.w_artist * p.artist_sim + m.w_album * p.album_sim AS margin,
         m.threshold
  FROM link_pairs p, m
  WHERE p.verified IS NOT NULL AND p.title_sim IS NOT NULL AND NOT isnan(p.title_sim) AND p.artist_sim IS NOT NULL AND NOT isnan(p.artist_sim) AND p.album_sim IS NOT NULL AND NOT isnan(p.album_sim)
), probs AS (SELECT *, 1.0 / (1.0 + exp(-margin)) AS score FROM scored)
SELECT dataset, row_order, left_id, right_id, label, margin, score,
       CASE WHEN score > threshold THEN 1.0 ELSE 0.0 END AS prediction
FROM probs
