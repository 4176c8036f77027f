-- Provision per scenario and stage, month by month, and the weighted total of the scenarios.
WITH scenarios(scenario, weight, pd_factor) AS (VALUES ('baseline', 0.4, 1.0), ('upside', 0.3, 0.8), ('downside', 0.3, 1.25)),
loans AS (
  SELECT s.scenario, s.weight::DOUBLE AS weight, e.loan_id, e.stage, e.lgd, e.exposure AS a, l.interest_rate / 1200.0 AS r,
         l.term_months AS n, 1 - pow(1 - least(1.0, e.pd_12m * s.pd_factor::DOUBLE), 1.0 / 12) AS h
  FROM loan_ecl e JOIN loan_book l ON l.loan_id = e.loan_id CROSS JOIN scenarios s),
months AS (SELECT *, unnest(generate_series(1, CASE WHEN stage = 2 THEN n ELSE least(n, 12) END)) AS t FROM loans),
losses AS (
  SELECT scenario, weight, loan_id, any_value(stage) AS stage, any_value(a) AS exposure,
         any_value(lgd) * CASE WHEN any_value(stage) = 3 THEN any_value(a) ELSE sum(
           CASE WHEN r = 0 THEN a * (1 - (t - 1) / n) ELSE a * (pow(1 + r, n) - pow(1 + r, t - 1)) / (pow(1 + r, n) - 1) END
           * h * pow(1 - h, t - 1) * pow(1.05, -t / 12.0)) END AS ecl
  FROM months GROUP BY scenario, weight, loan_id),
stages AS (
  SELECT scenario, stage, weight, count(*) AS n_loans, sum(exposure) AS exposure, sum(ecl) AS ecl
  FROM losses GROUP BY scenario, stage, weight),
every AS (
  SELECT * FROM stages
  UNION ALL
  SELECT 'weighted', stage, 1.0, any_value(n_loans), any_value(exposure), sum(weight * ecl) FROM stages GROUP BY stage)
SELECT scenario, stage, weight, n_loans, exposure, ecl, ecl / exposure AS coverage_ratio FROM every
