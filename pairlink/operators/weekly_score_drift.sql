-- Mean score, predicted-link rate and link rate per matcher and UTC week (Monday start).
WITH once AS (SELECT DISTINCT * FROM matcher_scores)
SELECT matcher, CAST(date_trunc('week', scored_at AT TIME ZONE 'UTC') AS DATE) AS week_start,
       count(*) AS n_rows,
       avg(score) FILTER (WHERE score IS NOT NULL AND NOT isnan(score)) AS mean_score,
       avg(CAST(decision AS DOUBLE)) AS predicted_rate,
       avg(CAST(verified AS DOUBLE)) AS link_rate
FROM once GROUP BY ALL
