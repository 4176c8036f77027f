-- Numeric loan inputs standardised with the mean and population standard deviation of all loans (long form).
WITH lv AS (
  SELECT * FROM (
    SELECT loan_id, age::DOUBLE AS age, annual_income, employment_years, loan_amount, interest_rate,
           term_months::DOUBLE AS term_months, dti_ratio, credit_history_years,
           num_open_accounts::DOUBLE AS num_open_accounts, num_delinquencies_2y::DOUBLE AS num_delinquencies_2y,
           revolving_utilization FROM loan_book)
  UNPIVOT INCLUDE NULLS (value FOR feature IN (age, annual_income, employment_years, loan_amount, interest_rate, term_months, dti_ratio,
     credit_history_years, num_open_accounts, num_delinquencies_2y, revolving_utilization))),
st AS (SELECT feature, avg(value) AS mu, stddev_pop(value) AS sd FROM lv GROUP BY feature)
SELECT lv.loan_id, lv.feature,
       (lv.value - st.mu) / CASE WHEN st.sd = 0 OR st.sd IS NULL THEN 1 ELSE st.sd END AS value
FROM lv JOIN st ON st.feature = lv.feature
