-- Default rate per origination month end, every month of the range listed.
WITH m AS (SELECT last_day(origination_date) AS month_end, default_flag FROM loan_book),
r AS (SELECT min(month_end) AS a, max(month_end) AS b FROM m),
g AS (SELECT last_day(unnest(generate_series(a, b, INTERVAL 1 MONTH))::DATE) AS month_end FROM r)
SELECT g.month_end, count(m.default_flag)::BIGINT AS n, avg(m.default_flag) AS default_rate
FROM g LEFT JOIN m ON m.month_end = g.month_end GROUP BY g.month_end
