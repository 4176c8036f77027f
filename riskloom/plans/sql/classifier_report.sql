-- One evaluation line per binary model: ranking metrics, Brier score and the confusion counts at 0.5.
WITH c AS (
  SELECT model_name, count(*)::BIGINT AS n, avg(label) AS positive_rate,
         avg((score - label) * (score - label)) AS brier,
         count_if(score >= 0.5 AND label = 1)::BIGINT AS tp, count_if(score >= 0.5 AND label = 0)::BIGINT AS fp,
         count_if(score < 0.5 AND label = 0)::BIGINT AS tn, count_if(score < 0.5 AND label = 1)::BIGINT AS fn
  FROM labelled_scores GROUP BY model_name),
pr AS (
  SELECT *, CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
            CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall
  FROM c)
SELECT pr.model_name, pr.n, pr.positive_rate, a.auc_roc, a.gini, k.ks, ap.auc_pr, pr.brier, 0.5 AS threshold,
       pr.precision, pr.recall,
       CASE WHEN pr.precision + pr.recall = 0 THEN 0
            ELSE 2 * pr.precision * pr.recall / (pr.precision + pr.recall) END AS f1,
       pr.tp, pr.fp, pr.tn, pr.fn
FROM pr JOIN auc_gini a USING (model_name) JOIN ks_statistic k USING (model_name)
        JOIN average_precision ap USING (model_name)
