-- Information value of every loan feature (decile bins for numbers, levels for categories), ranked and labelled.
WITH f AS (
  SELECT unnest(['age', 'annual_income', 'employment_years', 'loan_amount', 'interest_rate', 'term_months',
                 'dti_ratio', 'credit_history_years', 'num_open_accounts', 'num_delinquencies_2y',
                 'revolving_utilization']) AS feature, 'numeric' AS type
  UNION ALL SELECT unnest(['home_ownership', 'loan_purpose']), 'categorical'),
iv AS (
  SELECT feature, sum(iv_bin) AS iv FROM woe_numeric GROUP BY feature
  UNION ALL SELECT feature, sum(iv_bin) FROM woe_categorical GROUP BY feature),
j AS (SELECT f.feature, coalesce(iv.iv, 0.0) AS iv, f.type FROM f LEFT JOIN iv ON iv.feature = f.feature)
SELECT feature, iv, type,
       CASE WHEN iv < 0.02 THEN 'useless' WHEN iv < 0.10 THEN 'weak' WHEN iv < 0.30 THEN 'medium'
            WHEN iv < 0.50 THEN 'strong' ELSE 'suspicious (check leakage)' END AS strength,
       row_number() OVER (ORDER BY iv DESC, feature)::INT AS rank
FROM j
