-- Size, fraud count and rate of every linked group of two or more accounts, with its five smallest members, ranked.
WITH c AS (
  SELECT cc.component_id, cc.account_id, a.is_fraud
  FROM connected_components cc JOIN account_identities a ON a.account_id = cc.account_id),
g AS (
  SELECT component_id, count(*)::BIGINT AS size, sum(is_fraud)::BIGINT AS n_fraud, list_sort(list(account_id)) AS ids
  FROM c GROUP BY component_id HAVING count(*) >= 2)
SELECT component_id, size, n_fraud, n_fraud / size AS fraud_rate,
       array_to_string(ids[1:5], ', ') || CASE WHEN size > 5 THEN ', …' ELSE '' END AS members_sample,
       row_number() OVER (ORDER BY n_fraud / size DESC, size DESC, component_id)::BIGINT AS rank
FROM g
