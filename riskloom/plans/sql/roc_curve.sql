-- ROC points of every binary model: a start row at the origin, then the false and true positive rates at each distinct score.
SELECT model_name, NULL::DOUBLE AS threshold, 0.0::DOUBLE AS fpr, 0.0::DOUBLE AS tpr
FROM labelled_scores GROUP BY model_name
UNION ALL
SELECT model_name, score AS threshold,
       CASE WHEN n_total = 0 THEN NULL ELSE fp / n_total END AS fpr,
       CASE WHEN p_total = 0 THEN NULL ELSE tp / p_total END AS tpr
FROM score_ladder
