-- The pair table without exact repeated rows.
SELECT DISTINCT dataset, row_order, left_id, right_id, verified, title_sim, artist_sim, album_sim
FROM link_pairs
