-- The first 20 pairs in file order.
SELECT CAST(row_number() OVER (ORDER BY dataset, row_order) AS INTEGER) AS pos,
       dataset, row_order, left_id, right_id, verified, title_sim, artist_sim, album_sim
FROM link_pairs
QUALIFY pos <= 20
