-- Weight of evidence and information value per stored level of the loan categories.
WITH l AS (
  SELECT 'home_ownership' AS feature, home_ownership AS level, default_flag FROM loan_book
  UNION ALL SELECT 'loan_purpose', loan_purpose, default_flag FROM loan_book),
c AS (SELECT feature, level, count(*)::BIGINT AS n, sum(default_flag)::BIGINT AS n_bad,
             sum(1 - default_flag)::BIGINT AS n_good
      FROM l WHERE level IS NOT NULL GROUP BY feature, level),
d AS (SELECT *, n_good / greatest(sum(n_good) OVER (PARTITION BY feature), 1) AS g,
                n_bad / greatest(sum(n_bad) OVER (PARTITION BY feature), 1) AS b FROM c),
z AS (SELECT *, CASE WHEN g = 0 THEN 1e-6 ELSE g END AS dist_good, CASE WHEN b = 0 THEN 1e-6 ELSE b END AS dist_bad FROM d)
SELECT feature, level, n, n_bad, n_good, dist_good, dist_bad, ln(dist_good / dist_bad) AS woe,
       (dist_good - dist_bad) * ln(dist_good / dist_bad) AS iv_bin
FROM z
