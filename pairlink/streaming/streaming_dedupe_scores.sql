-- Final result of the de-duplicating stream: each score_id once (copies are identical).
SELECT DISTINCT score_id, matcher, dataset, left_id, right_id, verified, score, decision, scored_at, received_at
FROM matcher_scores
