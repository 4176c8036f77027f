-- AUC by the rank-sum (Mann-Whitney) formula with tied scores given their average rank.
WITH r AS (
  SELECT model_name, label,
         rank() OVER (PARTITION BY model_name ORDER BY score)
           + (count(*) OVER (PARTITION BY model_name, score) - 1) / 2.0 AS ar
  FROM labelled_scores),
a AS (
  SELECT model_name, count(*)::BIGINT AS n,
         CASE WHEN sum(label) = 0 OR sum(1 - label) = 0 THEN NULL
              ELSE (sum(CASE WHEN label = 1 THEN ar ELSE 0 END) - sum(label) * (sum(label) + 1) / 2.0)
                   / (sum(label)::DOUBLE * sum(1 - label)) END AS auc_roc
  FROM r GROUP BY model_name)
SELECT model_name, n, auc_roc, 2 * auc_roc - 1 AS gini FROM a
