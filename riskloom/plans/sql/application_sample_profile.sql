-- Application counts, frauds and date range overall and per 60-day out-of-time split.
WITH c AS (SELECT max(application_date) - INTERVAL 60 DAY AS cutoff FROM loan_applications),
s AS (SELECT a.*, CASE WHEN a.application_date <= c.cutoff THEN 'dev' ELSE 'oot' END AS split
      FROM loan_applications a, c)
SELECT coalesce(split, 'all') AS split, count(*)::BIGINT AS n, sum(fraud_flag)::BIGINT AS n_fraud,
       sum(fraud_flag) / count(*) AS fraud_rate, min(application_date) AS first_date,
       max(application_date) AS last_date
FROM s GROUP BY ROLLUP (split)
