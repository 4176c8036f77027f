-- Each payment against all earlier payments of its card; payments at the same instant don't count.
WITH payments AS (SELECT DISTINCT transaction_id, timestamp, customer_id, merchant_id, amount, is_fraud FROM card_transactions)
SELECT transaction_id, count(*) OVER earlier AS prior_count,
       date_diff('microsecond', max(timestamp) OVER earlier, timestamp) / 1e6 AS seconds_since_last,
       amount / nullif(avg(amount) OVER earlier, 0) AS amount_ratio,
       CASE WHEN timestamp = min(timestamp) OVER (PARTITION BY customer_id, merchant_id) THEN 1 ELSE 0 END AS new_merchant,
       avg(is_fraud) OVER earlier AS prior_fraud_rate
FROM payments
WINDOW earlier AS (PARTITION BY customer_id ORDER BY timestamp
                   RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
