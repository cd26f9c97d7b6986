-- Per dataset data-quality counts of the pair table.
WITH rows_once AS (
  SELECT dataset, row_order, left_id, right_id, verified, title_sim, artist_sim, album_sim,
         count(*) AS copies
  FROM link_pairs
  GROUP BY ALL
), flagged AS (
  SELECT *,
         coalesce(isnan(title_sim), false) OR coalesce(isnan(artist_sim), false)
           OR coalesce(isnan(album_sim), false) AS any_nan,
         coalesce(NOT isnan(title_sim) AND (title_sim < 0 OR title_sim > 1), false)
           OR coalesce(NOT isnan(artist_sim) AND (artist_sim < 0 OR artist_sim > 1), false)
           OR coalesce(NOT isnan(album_sim) AND (album_sim < 0 OR album_sim > 1), false) AS out_of_range,
         coalesce(verified IS NOT NULL AND NOT isnan(title_sim) AND NOT isnan(artist_sim)
                  AND NOT isnan(album_sim), false) AS complete
  FROM rows_once
), per_dataset AS (
  SELECT dataset,
         CAST(sum(copies) AS BIGINT) AS n_rows,
         CAST(sum(copies) - count(*) AS BIGINT) AS repeated_rows,
         CAST(coalesce(sum(copies) FILTER (WHERE verified IS NULL), 0) AS BIGINT) AS null_verified,
         CAST(coalesce(sum(copies) FILTER (WHERE title_sim IS NULL), 0) AS BIGINT) AS null_title,
         CAST(coalesce(sum(copies) FILTER (WHERE artist_sim IS NULL), 0) AS BIGINT) AS null_artist,
         CAST(coalesce(sum(copies) FILTER (WHERE album_sim IS NULL), 0) AS BIGINT) AS null_album,
         CAST(coalesce(sum(copies) FILTER (WHERE any_nan), 0) AS BIGINT) AS nan_rows,
         CAST(coalesce(sum(copies) FILTER (WHERE out_of_range), 0) AS BIGINT) AS out_of_range_rows,
         CAST(coalesce(sum(copies) FILTER (WHERE complete), 0) AS BIGINT) AS complete_rows,
         CAST(coalesce(sum(copies) FILTER (WHERE complete AND verified), 0) AS BIGINT) AS links,
         CAST(coalesce(sum(copies) FILTER (WHERE complete AND NOT verified), 0) AS BIGINT) AS non_links
  FROM flagged
  GROUP BY dataset
), relisted AS (
  SELECT dataset, count(*) FILTER (WHERE orders > 1) AS relisted_pairs
  FROM (SELECT dataset, left_id, right_id, count(DISTINCT row_order) AS orders
        FROM rows_once GROUP BY ALL)
  GROUP BY dataset
)
SELECT p.dataset, n_rows, repeated_rows, CAST(coalesce(relisted_pairs, 0) AS BIGINT) AS relisted_pairs,
       null_verified, null_title, null_artist, null_album, nan_rows, out_of_range_rows,
       complete_rows, links, non_links
FROM per_dataset p LEFT JOIN relisted r ON p.dataset = r.dataset
