-- Provision by IFRS 9 stage over the per-loan ECL (loan_ecl.sql is inlined as a view by the caller).
SELECT stage,
       CASE stage WHEN 1 THEN 'Stage 1 - Performing' WHEN 2 THEN 'Stage 2 - Underperforming'
                  ELSE 'Stage 3 - Credit-impaired' END AS stage_name,
       count(*)::BIGINT AS n_loans, sum(exposure) AS exposure, sum(ecl) AS ecl,
       sum(ecl) / sum(exposure) AS coverage_ratio,
       count(*) / sum(count(*)) OVER () AS pct_of_book
FROM loan_ecl GROUP BY stage
