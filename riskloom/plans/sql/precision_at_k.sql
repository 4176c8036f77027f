-- Frauds among the top k transactions by each transaction model's score (ties by id), for k = 50, 100, 500, 1000, 5000.
WITH r AS (
  SELECT model_name, label,
         row_number() OVER (PARTITION BY model_name ORDER BY score DESC, entity_id) AS rk,
         count(*) OVER (PARTITION BY model_name) AS n,
         sum(label) OVER (PARTITION BY model_name) AS p
  FROM labelled_scores WHERE model_name IN ('txn_boosted', 'txn_isolation')),
ks AS (SELECT unnest([50, 100, 500, 1000, 5000]) AS k),
h AS (
  SELECT r.model_name, ks.k, any_value(r.n) AS n, any_value(r.p) AS p,
         sum(CASE WHEN r.rk <= ks.k THEN r.label ELSE 0 END) AS hits
  FROM r JOIN ks ON TRUE GROUP BY r.model_name, ks.k)
SELECT model_name, k::INT AS k, hits::BIGINT AS hits,
       CASE WHEN n = 0 THEN NULL ELSE hits / least(k, n) END AS precision,
       hits / greatest(p, 1) AS recall
FROM h
