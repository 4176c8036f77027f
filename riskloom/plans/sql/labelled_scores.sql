-- Current score (latest scored_at, ties to larger score_id) of every binary model, joined to its outcome label.
WITH cur AS (
  SELECT model_name, entity_id, score
  FROM (SELECT *, row_number() OVER (PARTITION BY model_name, entity_id
                                     ORDER BY scored_at DESC, score_id DESC) AS rn
        FROM model_scores
        WHERE model_name IN ('pd_logistic', 'pd_boosted', 'app_boosted', 'txn_boosted', 'txn_isolation'))
  WHERE rn = 1),
lab AS (
  SELECT 'loan' AS kind, loan_id AS entity_id, default_flag AS label FROM loan_book
  UNION ALL SELECT 'application', application_id, fraud_flag FROM loan_applications
  UNION ALL SELECT DISTINCT 'transaction', transaction_id, is_fraud FROM card_transactions)
SELECT c.model_name, c.entity_id, c.score, l.label
FROM cur c JOIN lab l
  ON l.entity_id = c.entity_id
 AND l.kind = CASE WHEN c.model_name LIKE 'pd_%' THEN 'loan'
                   WHEN c.model_name LIKE 'app_%' THEN 'application' ELSE 'transaction' END
