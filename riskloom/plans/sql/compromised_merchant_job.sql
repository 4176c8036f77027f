WITH payments AS (
    SELECT DISTINCT transaction_id, customer_id, merchant_id, "timestamp" AS paid, is_fraud FROM card_transactions
),
visits AS (
    SELECT merchant_id, customer_id, min(paid) AS first_paid FROM payments GROUP BY ALL
),
pairs AS (
    SELECT v.merchant_id, (count(f.paid) > 0)::INT AS hit
    FROM visits v
    LEFT JOIN (SELECT * FROM payments WHERE is_fraud = 1) f
        ON f.customer_id = v.customer_id AND f.merchant_id <> v.merchant_id
        AND f.paid > v.first_paid AND f.paid <= v.first_paid + INTERVAL 720 HOUR
    GROUP BY v.merchant_id, v.customer_id
),
merchants AS (
    SELECT merchant_id, count(*) AS n_cards, sum(hit)::BIGINT AS n_hit, (SELECT avg(hit) FROM pairs) AS base_rate
    FROM pairs GROUP BY merchant_id
)
SELECT merchant_id, n_cards, n_hit, n_hit / n_cards AS hit_rate, base_rate, n_hit - n_cards * base_rate AS excess,
       rank() OVER (ORDER BY n_hit - n_cards * base_rate DESC) AS risk_rank
FROM merchants
