-- Mean realised LGD of each loan's purpose, else of all defaults with a realised loss.
WITH d AS (
  SELECT loan_purpose, loss_given_default FROM loan_book
  WHERE default_flag = 1 AND loss_given_default IS NOT NULL AND NOT isnan(loss_given_default)),
s AS (SELECT loan_purpose, avg(loss_given_default) AS lgd FROM d GROUP BY loan_purpose),
o AS (SELECT avg(loss_given_default) AS lgd FROM d)
SELECT l.loan_id, l.loan_purpose, coalesce(s.lgd, o.lgd) AS lgd,
       CASE WHEN s.lgd IS NOT NULL THEN 'segment' ELSE 'overall' END AS source
FROM loan_book l LEFT JOIN s ON s.loan_purpose = l.loan_purpose CROSS JOIN o
