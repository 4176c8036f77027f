-- Transactions whose current anomaly score reaches the interpolated 99th percentile of all current anomaly scores.
WITH cur AS (
  SELECT entity_id, score
  FROM (SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY scored_at DESC, score_id DESC) AS rn
        FROM model_scores WHERE model_name = 'txn_isolation')
  WHERE rn = 1),
q AS (SELECT quantile_cont(score, 0.99) AS cut FROM cur)
SELECT cur.entity_id, cur.score, q.cut, CASE WHEN cur.score >= q.cut THEN 1 ELSE 0 END::INT AS flagged
FROM cur CROSS JOIN q
