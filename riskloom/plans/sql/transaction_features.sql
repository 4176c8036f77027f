-- Night and high-amount flags against the interpolated 95th percentile, and log amount, per distinct payment.
WITH t AS (SELECT DISTINCT * FROM card_transactions),
p AS (SELECT quantile_cont(amount, 0.95) AS p95 FROM t)
SELECT t.transaction_id, (t.hour_of_day < 6)::INT AS is_night, (t.amount > p.p95)::INT AS high_amount,
       ln(1 + t.amount) AS amount_log, p.p95
FROM t, p
