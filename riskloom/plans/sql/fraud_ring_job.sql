-- Suspicious rings: groups of at least four accounts with a fraud rate of at least 0.8, with their edges and members.
WITH c AS (
  SELECT cc.component_id, cc.account_id, a.is_fraud
  FROM connected_components cc JOIN account_identities a ON a.account_id = cc.account_id),
g AS (
  SELECT component_id, count(*)::BIGINT AS size, sum(is_fraud)::BIGINT AS n_fraud, list_sort(list(account_id)) AS ids
  FROM c GROUP BY component_id),
r AS (SELECT * FROM g WHERE size >= 4 AND n_fraud / size >= 0.8),
ew AS (
  SELECT cc.component_id, count(*) AS n_edges, sum(e.weight) AS total_weight
  FROM shared_attribute_edges e JOIN connected_components cc ON cc.account_id = e.src GROUP BY cc.component_id)
SELECT r.component_id, r.size, r.n_fraud, r.n_fraud / r.size AS fraud_rate,
       coalesce(ew.n_edges, 0)::BIGINT AS n_edges, coalesce(ew.total_weight, 0)::BIGINT AS total_weight,
       array_to_string(r.ids[1:5], ', ') || CASE WHEN r.size > 5 THEN ', …' ELSE '' END AS members_sample
FROM r LEFT JOIN ew ON ew.component_id = r.component_id
