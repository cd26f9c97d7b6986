-- Sizes of the first-N split of 1_2 by split and class, with subtotals.
WITH ranked AS (
  SELECT dataset, row_order, left_id, right_id, CAST(verified AS DOUBLE) AS label,
         title_sim, artist_sim, album_sim,
         row_number() OVER (PARTITION BY verified ORDER BY row_order) AS rn
  FROM link_pairs
  WHERE dataset = '1_2' AND verified IS NOT NULL AND title_sim IS NOT NULL AND NOT isnan(title_sim) AND artist_sim IS NOT NULL AND NOT isnan(artist_sim) AND album_sim IS NOT NULL AND NOT isnan(album_sim)
), split AS (
  SELECT dataset, row_order, left_id, right_id, label, title_sim, artist_sim, album_sim,
         CASE WHEN rn <= 500 THEN 'train' ELSE 'test' END AS split
  FROM ranked
)
SELECT split, label, count(*) AS n
FROM split
GROUP BY ROLLUP (split, label)
