-- Distinct transactions with a timestamp, numbered in event-time order (ties by id) as written to CSV.
WITH t AS (SELECT DISTINCT * FROM card_transactions WHERE "timestamp" IS NOT NULL)
SELECT row_number() OVER (ORDER BY "timestamp", transaction_id)::BIGINT AS pos, transaction_id, "timestamp",
       customer_id, merchant_id, amount, merchant_category, channel, country, device_type, hour_of_day, is_fraud,
       ingested_at
FROM t
