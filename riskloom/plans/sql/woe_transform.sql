-- Each loan's scorecard inputs replaced by the WoE of their bin; NULL, unseen and out-of-range values give 0.
WITH lv AS (
  SELECT * FROM (
    SELECT loan_id, age::DOUBLE AS age, annual_income, employment_years, loan_amount, interest_rate, dti_ratio,
           credit_history_years, num_open_accounts::DOUBLE AS num_open_accounts,
           num_delinquencies_2y::DOUBLE AS num_delinquencies_2y, revolving_utilization FROM loan_book)
  UNPIVOT INCLUDE NULLS (value FOR feature IN (age, annual_income, employment_years, loan_amount, interest_rate, dti_ratio, credit_history_years,
     num_open_accounts, num_delinquencies_2y, revolving_utilization))),
cv AS (
  SELECT loan_id, 'home_ownership' AS feature, home_ownership AS level FROM loan_book
  UNION ALL SELECT loan_id, 'loan_purpose', loan_purpose FROM loan_book),
nw AS (SELECT * FROM woe_tables WHERE kind = 'numeric'),
cw AS (SELECT * FROM woe_tables WHERE kind = 'categorical')
SELECT lv.loan_id, lv.feature, coalesce(nw.woe, 0.0) AS woe
FROM lv LEFT JOIN nw ON nw.feature = lv.feature
 AND ((lv.value > nw.lower AND lv.value <= nw.upper) OR (nw.bin_label = '0' AND lv.value = nw.lower))
WHERE lv.feature IN (SELECT feature FROM nw)
UNION ALL
SELECT cv.loan_id, cv.feature, coalesce(cw.woe, 0.0)
FROM cv LEFT JOIN cw ON cw.feature = cv.feature AND cw.bin_label = cv.level
