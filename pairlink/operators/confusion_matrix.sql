-- Four (label, prediction) cells per matcher and dataset.
WITH once AS (SELECT DISTINCT * FROM matcher_scores), counts AS (
  SELECT matcher, dataset, count(*) AS n,
         count(*) FILTER (WHERE verified AND decision) AS tp,
         count(*) FILTER (WHERE NOT verified AND NOT decision) AS tn,
         count(*) FILTER (WHERE NOT verified AND decision) AS fp,
         count(*) FILTER (WHERE verified AND NOT decision) AS fn
  FROM once
  WHERE verified IS NOT NULL AND decision IS NOT NULL
  GROUP BY matcher, dataset
)
SELECT matcher, dataset, 0.0::DOUBLE AS label, 0.0::DOUBLE AS prediction, tn AS n FROM counts
UNION ALL SELECT matcher, dataset, 0.0::DOUBLE, 1.0::DOUBLE, fp FROM counts
UNION ALL SELECT matcher, dataset, 1.0::DOUBLE, 0.0::DOUBLE, fn FROM counts
UNION ALL SELECT matcher, dataset, 1.0::DOUBLE, 1.0::DOUBLE, tp FROM counts
