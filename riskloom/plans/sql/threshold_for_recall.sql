-- Highest distinct score whose recall reaches each target, with recall and flagged rows there.
WITH t AS (SELECT * FROM (VALUES (0.8), (0.9)) v(target_recall)),
hit AS (
  SELECT l.model_name, t.target_recall, max(l.score) AS threshold
  FROM score_ladder l, t
  WHERE l.p_total > 0 AND l.tp / l.p_total >= t.target_recall
  GROUP BY ALL),
models AS (SELECT DISTINCT model_name, p_total FROM score_ladder)
SELECT m.model_name, t.target_recall, coalesce(h.threshold, 0.0) AS threshold,
       (SELECT CASE WHEN m.p_total = 0 THEN NULL ELSE sum(label) / m.p_total END
          FROM labelled_scores s WHERE s.model_name = m.model_name AND s.score >= coalesce(h.threshold, 0.0)) AS recall,
       (SELECT count(*) FROM labelled_scores s
          WHERE s.model_name = m.model_name AND s.score >= coalesce(h.threshold, 0.0))::BIGINT AS flagged
FROM models m CROSS JOIN t LEFT JOIN hit h ON h.model_name = m.model_name AND h.target_recall = t.target_recall
