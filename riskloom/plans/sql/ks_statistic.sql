-- Largest gap between the shares of positives and negatives scoring at or above each distinct score.
WITH g AS (
  SELECT model_name, score,
         abs(tp / greatest(p_total, 1) - fp / greatest(n_total, 1)) AS gap
  FROM score_ladder),
m AS (SELECT model_name, max(gap) AS ks FROM g GROUP BY model_name)
SELECT m.model_name, m.ks, max(g.score) AS ks_score
FROM m JOIN g ON g.model_name = m.model_name AND g.gap = m.ks
GROUP BY m.model_name, m.ks
