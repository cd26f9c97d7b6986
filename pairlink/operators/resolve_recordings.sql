WITH RECURSIVE verdicts AS (
  SELECT dataset, left_id, right_id, arg_max(verified, row_order) AS verified
  FROM link_pairs WHERE verified IS NOT NULL GROUP BY ALL
),
nodes AS (
  SELECT '1:' || left_id AS a, dataset || ':' || right_id AS b FROM verdicts WHERE verified
),
edges AS (SELECT a, b FROM nodes UNION SELECT b, a FROM nodes),
reached AS (
  SELECT DISTINCT a AS node, a AS seen FROM edges WHERE a LIKE '1:%'
  UNION
  SELECT e.b, r.seen FROM reached r JOIN edges e ON r.node = e.a
),
groups AS (
  SELECT node, min(split_part(seen, ':', 2)::BIGINT) AS recording_id FROM reached GROUP BY node
)
SELECT split_part(node, ':', 1) AS source, split_part(node, ':', 2)::BIGINT AS record_id, recording_id,
  count(*) OVER (PARTITION BY recording_id) AS n_records
FROM groups
