-- Keys, numeric label and the three similarities.
SELECT dataset, row_order, left_id, right_id, CAST(verified AS DOUBLE) AS label,
       title_sim, artist_sim, album_sim
FROM link_pairs
