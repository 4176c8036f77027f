-- Ratio weights (negatives over positives for positives) and balanced class weights per loan.
WITH c AS (SELECT sum(default_flag) AS p, sum(1 - default_flag) AS n FROM loan_book)
SELECT l.loan_id, l.default_flag,
       CASE WHEN l.default_flag = 1 THEN c.n / greatest(c.p, 1) ELSE 1.0 END AS ratio_weight,
       CASE WHEN l.default_flag = 1 THEN (c.p + c.n) / (2.0 * c.p) ELSE (c.p + c.n) / (2.0 * c.n) END AS balanced_weight
FROM loan_book l, c
