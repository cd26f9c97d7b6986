-- Every pair with its numeric label.
SELECT dataset, row_order, left_id, right_id, verified, CAST(verified AS DOUBLE) AS label
FROM link_pairs
