-- The ten source-1 records with the most candidate rows.
WITH per_left AS (
  SELECT left_id, count(*) AS n_rows, count(DISTINCT dataset) AS datasets,
         count(*) FILTER (WHERE verified) AS link_rows
  FROM link_pairs GROUP BY left_id
)
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, left_id) AS INTEGER) AS rank_no,
       left_id, n_rows, CAST(datasets AS INTEGER) AS datasets, link_rows,
       CAST(n_rows AS DOUBLE) / (SELECT count(*) FROM link_pairs) AS share
FROM per_left
QUALIFY rank_no <= 10
