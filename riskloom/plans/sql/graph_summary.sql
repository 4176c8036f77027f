-- Graph size and the mean graph features of fraud and legitimate accounts.
SELECT is_fraud, (SELECT count(*) FROM account_identities)::BIGINT AS n_nodes,
       (SELECT count(*) FROM shared_attribute_edges)::BIGINT AS n_edges, count(*)::BIGINT AS n_accounts,
       avg(degree) AS mean_degree, avg(weighted_degree) AS mean_weighted_degree,
       avg(component_size) AS mean_component_size, avg(component_fraud_rate) AS mean_component_fraud_rate
FROM account_graph_features GROUP BY is_fraud
