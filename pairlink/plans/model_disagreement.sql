-- Per dataset: complete pairs both stored models get right, only one gets right, or neither.
WITH a AS (SELECT * FROM link_models WHERE model_name = 'first_n_1_2_1000' ORDER BY model_id LIMIT 1),
b AS (SELECT * FROM link_models WHERE model_name = 'random_1_2_1000' ORDER BY model_id LIMIT 1),
usable AS (
  SELECT dataset, CAST(verified AS DOUBLE) AS label, title_sim, artist_sim, album_sim
  FROM link_pairs
  WHERE verified IS NOT NULL AND title_sim IS NOT NULL AND NOT isnan(title_sim)
    AND artist_sim IS NOT NULL AND NOT isnan(artist_sim) AND album_sim IS NOT NULL AND NOT isnan(album_sim)
), judged AS (
  SELECT u.dataset,
         (CASE WHEN 1.0 / (1.0 + exp(-(a.intercept + a.w_title * u.title_sim + a.w_artist * u.artist_sim + a.w_album * u.album_sim))) > a.threshold
               THEN 1.0 ELSE 0.0 END) = u.label AS a_right,
         (CASE WHEN 1.0 / (1.0 + exp(-(b.intercept + b.w_title * u.title_sim + b.w_artist * u.artist_sim + b.w_album * u.album_sim))) > b.threshold
               THEN 1.0 ELSE 0.0 END) = u.label AS b_right
  FROM usable u, a, b
)
SELECT dataset, 'first_n_1_2_1000' AS model_a, 'random_1_2_1000' AS model_b, count(*) AS n,
       count(*) FILTER (WHERE a_right AND b_right) AS both_right,
       count(*) FILTER (WHERE a_right AND NOT b_right) AS only_a_right,
       count(*) FILTER (WHERE NOT a_right AND b_right) AS only_b_right,
       count(*) FILTER (WHERE NOT a_right AND NOT b_right) AS both_wrong
FROM judged GROUP BY dataset
