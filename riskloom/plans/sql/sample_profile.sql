-- Loan-book size, defaults, date range and exposure overall and per six-month out-of-time split.
WITH c AS (SELECT max(origination_date) - INTERVAL 6 MONTH AS cutoff FROM loan_book),
s AS (SELECT l.*, CASE WHEN l.origination_date <= c.cutoff THEN 'dev' ELSE 'oot' END AS split
      FROM loan_book l, c)
SELECT coalesce(split, 'all') AS split, count(*)::BIGINT AS n, sum(default_flag)::BIGINT AS n_default,
       sum(default_flag) / count(*) AS default_rate, min(origination_date) AS first_date,
       max(origination_date) AS last_date, sum(loan_amount) AS exposure
FROM s GROUP BY ROLLUP (split)
