-- Alert set of classifier (score >= 0.5) or anomaly flag (99th percentile) over transactions holding both scores.
WITH cur AS (
  SELECT model_name, entity_id, score
  FROM (SELECT *, row_number() OVER (PARTITION BY model_name, entity_id
                                     ORDER BY scored_at DESC, score_id DESC) AS rn
        FROM model_scores WHERE model_name IN ('txn_boosted', 'txn_isolation'))
  WHERE rn = 1),
w AS (
  SELECT entity_id, max(CASE WHEN model_name = 'txn_boosted' THEN score END) AS b,
         max(CASE WHEN model_name = 'txn_isolation' THEN score END) AS i
  FROM cur GROUP BY entity_id),
lab AS (SELECT DISTINCT transaction_id, is_fraud FROM card_transactions),
j AS (
  SELECT w.b, w.i, lab.is_fraud FROM w JOIN lab ON lab.transaction_id = w.entity_id
  WHERE w.b IS NOT NULL AND w.i IS NOT NULL),
q AS (SELECT quantile_cont(i, 0.99) AS cut FROM j),
a AS (SELECT j.is_fraud, (j.b >= 0.5 OR j.i >= q.cut) AS alert FROM j CROSS JOIN q)
SELECT count(*)::BIGINT AS n, count_if(alert)::BIGINT AS alerts, count_if(alert) / count(*) AS alert_rate,
       count_if(alert AND is_fraud = 1)::BIGINT AS captured,
       count_if(alert AND is_fraud = 1) / greatest(count_if(alert), 1) AS precision,
       count_if(alert AND is_fraud = 1) / greatest(sum(is_fraud), 1) AS recall
FROM a
