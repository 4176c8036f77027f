-- Provision per stage and for the whole book (stage NULL), with each row's share of the book's ECL.
WITH r AS (
  SELECT stage, count(*)::BIGINT AS n_loans, sum(exposure) AS exposure, sum(ecl) AS ecl
  FROM loan_ecl GROUP BY ROLLUP (stage))
SELECT stage, n_loans, exposure, ecl, ecl / exposure AS coverage,
       CASE WHEN (SELECT ecl FROM r WHERE stage IS NULL) = 0 THEN NULL
            ELSE ecl / (SELECT ecl FROM r WHERE stage IS NULL) END AS share_of_ecl
FROM r
