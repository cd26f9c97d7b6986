-- Complete pairs with their similarity vector in the order title, artist, album.
SELECT dataset, row_order, left_id, right_id, CAST(verified AS DOUBLE) AS label,
       [title_sim, artist_sim, album_sim] AS features
FROM link_pairs
WHERE verified IS NOT NULL AND title_sim IS NOT NULL AND NOT isnan(title_sim) AND artist_sim IS NOT NULL AND NOT isnan(artist_sim) AND album_sim IS NOT NULL AND NOT isnan(album_sim)
