-- The twenty most confident wrong decisions of each kind per matcher.
WITH once AS (SELECT DISTINCT * FROM matcher_scores), errors AS (
  SELECT *, CASE WHEN decision AND NOT verified THEN 'false_positive'
                 WHEN NOT decision AND verified THEN 'false_negative' END AS kind
  FROM once
  WHERE verified IS NOT NULL AND decision IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)
)
SELECT matcher, kind,
       CAST(row_number() OVER (PARTITION BY matcher, kind
            ORDER BY CASE WHEN kind = 'false_positive' THEN -score ELSE score END, score_id) AS INTEGER) AS rank_no,
       score_id, dataset, left_id, right_id, score
FROM errors
WHERE kind IS NOT NULL
QUALIFY rank_no <= 20
