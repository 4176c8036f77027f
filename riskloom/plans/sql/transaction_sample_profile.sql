-- Card-feed size, frauds, time range and volume overall and per 14-day out-of-time split; copies count once.
WITH t AS (SELECT DISTINCT * FROM card_transactions WHERE "timestamp" IS NOT NULL),
c AS (SELECT max("timestamp") - INTERVAL 14 DAY AS cutoff FROM t),
s AS (SELECT t.*, CASE WHEN t."timestamp" <= c.cutoff THEN 'dev' ELSE 'oot' END AS split FROM t, c)
SELECT coalesce(split, 'all') AS split, count(*)::BIGINT AS n, sum(is_fraud)::BIGINT AS n_fraud,
       sum(is_fraud) / count(*) AS fraud_rate, min("timestamp") AS first_ts, max("timestamp") AS last_ts,
       sum(amount) AS amount
FROM s GROUP BY ROLLUP (split)
