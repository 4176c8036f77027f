-- Per-card counts over the previous hour and day and amount over the previous day (same-instant payments excluded).
WITH t AS (SELECT DISTINCT transaction_id, customer_id, timestamp, amount FROM card_transactions)
SELECT a.transaction_id,
       count(b.transaction_id) FILTER (WHERE b.timestamp >= a.timestamp - INTERVAL 1 HOUR)::BIGINT AS txn_count_1h,
       count(b.transaction_id)::BIGINT AS txn_count_24h,
       coalesce(sum(b.amount), 0.0) AS amount_sum_24h,
       (3 * count(b.transaction_id) FILTER (WHERE b.timestamp >= a.timestamp - INTERVAL 1 HOUR)
        + count(b.transaction_id))::BIGINT AS velocity_score
FROM t a LEFT JOIN t b
  ON b.customer_id = a.customer_id AND b.timestamp < a.timestamp AND b.timestamp >= a.timestamp - INTERVAL 24 HOUR
GROUP BY a.transaction_id
