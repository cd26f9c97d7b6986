WITH m AS (SELECT * FROM link_models WHERE model_name = 'first_n_1_2_1000' ORDER BY model_id LIMIT 1),
complete AS (
  SELECT *, row_number() OVER (PARTITION BY dataset, left_id, right_id ORDER BY row_order DESC) AS k
  FROM link_pairs
  WHERE title_sim IS NOT NULL AND artist_sim IS NOT NULL AND album_sim IS NOT NULL
    AND NOT isnan(title_sim) AND NOT isnan(artist_sim) AND NOT isnan(album_sim)
),
scored AS (
  SELECT c.*, 1 / (1 + exp(-(m.intercept + m.w_title * title_sim + m.w_artist * artist_sim + m.w_album * album_sim))) AS score, m.threshold
  FROM complete c, m
  WHERE k = 1 AND (dataset, left_id, right_id) NOT IN
    (SELECT (dataset, left_id, right_id) FROM link_pairs WHERE verified IS NOT NULL)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY abs(score - threshold), row_order) AS n FROM scored
)
SELECT dataset, n::INT AS rank_no, row_order, left_id, right_id, score, abs(score - threshold) AS distance
FROM ranked WHERE n <= 100
