-- Source-1 records per dataset by candidate count, in power-of-two buckets.
WITH pairs_once AS (SELECT DISTINCT dataset, left_id, right_id FROM link_pairs),
per_left AS (SELECT dataset, left_id, count(*) AS c FROM pairs_once GROUP BY ALL),
bucketed AS (SELECT dataset, CAST(floor(log2(c)) AS INTEGER) AS bucket, c FROM per_left)
SELECT dataset, bucket, CAST(pow(2, bucket) AS BIGINT) AS min_candidates,
       count(*) AS records, CAST(sum(c) AS BIGINT) AS pairs
FROM bucketed
GROUP BY dataset, bucket
