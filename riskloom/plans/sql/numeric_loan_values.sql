-- The eleven numeric loan inputs in long form, missing values left out.
SELECT * FROM (
  UNPIVOT (SELECT loan_id, default_flag, age::DOUBLE AS age, annual_income, employment_years, loan_amount,
                  interest_rate, term_months::DOUBLE AS term_months, dti_ratio, credit_history_years,
                  num_open_accounts::DOUBLE AS num_open_accounts, num_delinquencies_2y::DOUBLE AS num_delinquencies_2y,
                  revolving_utilization FROM loan_book)
  ON age, annual_income, employment_years, loan_amount, interest_rate, term_months, dti_ratio,
     credit_history_years, num_open_accounts, num_delinquencies_2y, revolving_utilization
  INTO NAME feature VALUE value)
WHERE value IS NOT NULL AND NOT isnan(value)
