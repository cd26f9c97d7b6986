-- Late arrivals per matcher and UTC day of scoring.
WITH once AS (SELECT DISTINCT * FROM matcher_scores), d AS (
  SELECT matcher, CAST(scored_at AT TIME ZONE 'UTC' AS DATE) AS score_day,
         (epoch_us(received_at) - epoch_us(scored_at)) / 1e6 AS delay
  FROM once
)
SELECT matcher, score_day, count(*) AS n_rows, count(*) FILTER (WHERE delay > 3600) AS late_rows,
       max(delay) AS max_delay_seconds,
       CAST(count(*) FILTER (WHERE delay > 3600) AS DOUBLE) / count(*) AS p_late
FROM d GROUP BY ALL
