-- Scorecard WoE tables in one relation: eighth-quantile bins of the numeric inputs except the term, one bin per category level.
WITH v AS (SELECT * FROM numeric_loan_values WHERE feature <> 'term_months'),
e AS (
  SELECT feature, list_sort(list_distinct(quantile_cont(value, [0, 0.125, 0.25, 0.375, 0.5, 0.625, 0.75, 0.875, 1])))
         AS edges
  FROM v GROUP BY feature),
nb AS (
  SELECT v.feature, v.default_flag, e.edges,
         len(list_filter(e.edges[2:len(e.edges) - 1], lambda x: x < v.value)) AS bin
  FROM v JOIN e ON e.feature = v.feature WHERE len(e.edges) >= 2),
cats AS (
  SELECT 'home_ownership' AS feature, home_ownership AS level, default_flag FROM loan_book
  UNION ALL SELECT 'loan_purpose', loan_purpose, default_flag FROM loan_book),
c AS (
  SELECT feature, 'numeric' AS kind, bin::VARCHAR AS bin_label, any_value(edges[bin + 1]) AS lower,
         any_value(edges[bin + 2]) AS upper, count(*)::BIGINT AS n, sum(default_flag)::BIGINT AS n_bad,
         sum(1 - default_flag)::BIGINT AS n_good
  FROM nb GROUP BY feature, bin
  UNION ALL
  SELECT feature, 'categorical', level, NULL, NULL, count(*)::BIGINT, sum(default_flag)::BIGINT,
         sum(1 - default_flag)::BIGINT
  FROM cats WHERE level IS NOT NULL GROUP BY feature, level),
d AS (
  SELECT *, n_good / greatest(sum(n_good) OVER (PARTITION BY feature), 1) AS g,
            n_bad / greatest(sum(n_bad) OVER (PARTITION BY feature), 1) AS b
  FROM c),
z AS (SELECT *, CASE WHEN g = 0 THEN 1e-6 ELSE g END AS dg, CASE WHEN b = 0 THEN 1e-6 ELSE b END AS db FROM d)
SELECT feature, kind, bin_label, lower::DOUBLE AS lower, upper::DOUBLE AS upper, n, n_bad,
       ln(dg / db) AS woe, (dg - db) * ln(dg / db) AS iv_bin
FROM z
