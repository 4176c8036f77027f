-- Fraud captured by groups of at least four accounts with a fraud rate of at least 0.8.
WITH c AS (
  SELECT component_id, count(*) AS size, sum(a.is_fraud) AS n_fraud
  FROM connected_components JOIN account_identities a USING (account_id) GROUP BY component_id),
s AS (SELECT * FROM c WHERE size >= 4 AND n_fraud / size >= 0.8),
t AS (SELECT sum(is_fraud) AS total_fraud FROM account_identities)
SELECT (SELECT count(*) FROM s)::BIGINT AS n_rings, coalesce((SELECT sum(size) FROM s), 0)::BIGINT AS n_accounts,
       coalesce((SELECT sum(n_fraud) FROM s), 0)::BIGINT AS fraud_captured, t.total_fraud::BIGINT AS total_fraud,
       coalesce((SELECT sum(n_fraud) FROM s), 0) / greatest(t.total_fraud, 1) AS capture_rate
FROM t
