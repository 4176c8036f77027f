-- Weight of evidence and information value per decile bin of the numeric loan inputs.
WITH c AS (
  SELECT feature, bin::INT AS bin, any_value(edges[bin + 1]) AS lower, any_value(edges[bin + 2]) AS upper,
         count(*)::BIGINT AS n, sum(default_flag)::BIGINT AS n_bad, sum(1 - default_flag)::BIGINT AS n_good
  FROM numeric_bins GROUP BY feature, bin),
d AS (
  SELECT *, n_good / greatest(sum(n_good) OVER (PARTITION BY feature), 1) AS g,
            n_bad / greatest(sum(n_bad) OVER (PARTITION BY feature), 1) AS b
  FROM c),
z AS (SELECT *, CASE WHEN g = 0 THEN 1e-6 ELSE g END AS dist_good, CASE WHEN b = 0 THEN 1e-6 ELSE b END AS dist_bad FROM d)
SELECT feature, bin, lower, upper, n, n_bad, n_good, dist_good, dist_bad, ln(dist_good / dist_bad) AS woe,
       (dist_good - dist_bad) * ln(dist_good / dist_bad) AS iv_bin
FROM z
