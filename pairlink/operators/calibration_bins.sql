-- Observed link rate in ten score bins per matcher.
WITH once AS (SELECT DISTINCT * FROM matcher_scores)
SELECT matcher, CAST(least(greatest(floor(10.0 * score), 0), 9) AS INTEGER) AS bin,
       count(*) AS n, avg(score) AS mean_score, avg(CAST(verified AS DOUBLE)) AS link_rate
FROM once
WHERE verified IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)
GROUP BY ALL
