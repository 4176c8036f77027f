-- Precision and recall of every binary model at each distinct score, with the model's base rate.
SELECT model_name, score AS threshold, tp / (tp + fp) AS precision,
       CASE WHEN p_total = 0 THEN NULL ELSE tp / p_total END AS recall,
       p_total / (p_total + n_total) AS base_rate
FROM score_ladder
