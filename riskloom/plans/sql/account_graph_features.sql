-- Degree, weighted degree and group size and fraud rate of every account.
WITH e AS (
  SELECT src AS account_id, weight FROM shared_attribute_edges
  UNION ALL SELECT dst, weight FROM shared_attribute_edges),
d AS (SELECT account_id, count(*) AS degree, sum(weight) AS weighted_degree FROM e GROUP BY account_id),
c AS (SELECT c.*, a.is_fraud FROM connected_components c JOIN account_identities a USING (account_id))
SELECT c.account_id, c.is_fraud, coalesce(d.degree, 0)::BIGINT AS degree,
       coalesce(d.weighted_degree, 0)::BIGINT AS weighted_degree, c.component_id, c.component_size,
       avg(c.is_fraud) OVER (PARTITION BY c.component_id) AS component_fraud_rate
FROM c LEFT JOIN d USING (account_id)
