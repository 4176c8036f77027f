-- Group fraud rate of every account without its own label, and its count of directly linked fraud accounts.
WITH cf AS (SELECT component_id, sum(is_fraud) AS nf FROM account_graph_features GROUP BY component_id),
e AS (SELECT src AS x, dst AS y FROM shared_attribute_edges UNION ALL SELECT dst, src FROM shared_attribute_edges),
nb AS (
  SELECT e.x AS account_id, sum(a.is_fraud) AS nfr
  FROM e JOIN account_identities a ON a.account_id = e.y GROUP BY e.x)
SELECT f.account_id, (f.component_size - 1)::BIGINT AS others,
       CASE WHEN f.component_size = 1 THEN NULL ELSE (cf.nf - f.is_fraud) / (f.component_size - 1) END
         AS loo_fraud_rate,
       coalesce(nb.nfr, 0)::BIGINT AS neighbour_fraud
FROM account_graph_features f JOIN cf ON cf.component_id = f.component_id
LEFT JOIN nb ON nb.account_id = f.account_id
