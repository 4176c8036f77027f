-- Current-score table: the latest row of every (model, entity) in the score log, ties to the larger score id.
SELECT model_name, entity_id, score_id, score, baseline_score, scored_at
FROM (SELECT *, row_number() OVER (PARTITION BY model_name, entity_id ORDER BY scored_at DESC, score_id DESC) AS rn
      FROM model_scores)
WHERE rn = 1
