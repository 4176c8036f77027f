-- Loans originated in the last six calendar months are out of time.
WITH c AS (SELECT (max(origination_date) - INTERVAL 6 MONTH)::DATE AS cutoff FROM loan_book)
SELECT l.loan_id, l.origination_date, CASE WHEN l.origination_date <= c.cutoff THEN 'dev' ELSE 'oot' END AS split,
       c.cutoff
FROM loan_book l, c
