-- Step area under the precision-recall curve: recall increments times precision at each distinct score.
SELECT model_name,
       CASE WHEN max(p_total) = 0 THEN NULL
            ELSE sum(pos * tp / (tp + fp)) / max(p_total) END AS auc_pr
FROM score_ladder GROUP BY model_name
