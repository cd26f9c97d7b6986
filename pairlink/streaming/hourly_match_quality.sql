-- Per matcher and UTC hour of scoring: scored and judged rows, tp, fp, fn, precision.
WITH once AS (SELECT DISTINCT * FROM matcher_scores), h AS (
  SELECT *, date_trunc('hour', scored_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start,
         verified IS NOT NULL AND decision IS NOT NULL AS judged
  FROM once
)
SELECT matcher, window_start, count(*) AS scored, count(*) FILTER (WHERE judged) AS judged,
       count(*) FILTER (WHERE judged AND verified AND decision) AS tp,
       count(*) FILTER (WHERE judged AND NOT verified AND decision) AS fp,
       count(*) FILTER (WHERE judged AND verified AND NOT decision) AS fn,
       CASE WHEN (count(*) FILTER (WHERE judged AND decision)) <> 0 THEN CAST(count(*) FILTER (WHERE judged AND verified AND decision) AS DOUBLE) / CAST(count(*) FILTER (WHERE judged AND decision) AS DOUBLE) END AS precision
FROM h GROUP BY ALL
