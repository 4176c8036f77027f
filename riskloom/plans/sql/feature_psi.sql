-- Stability of every numeric loan input from the first to the last origination year, ranked by PSI.
WITH yr AS (SELECT min(year(origination_date)) AS y0, max(year(origination_date)) AS y1 FROM loan_book),
s AS (
  SELECT v.feature, v.value,
         CASE WHEN year(l.origination_date) = yr.y0 THEN 'baseline'
              WHEN year(l.origination_date) = yr.y1 THEN 'current' END AS side
  FROM numeric_loan_values v JOIN loan_book l ON l.loan_id = v.loan_id CROSS JOIN yr),
k AS (SELECT * FROM s WHERE side IS NOT NULL),
e AS (
  SELECT feature,
         list_sort(list_distinct(['-inf'::DOUBLE]
           || quantile_cont(value, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1])[2:10] || ['inf'::DOUBLE])) AS edges
  FROM k WHERE side = 'baseline' GROUP BY feature),
b AS (
  SELECT k.feature, k.side, len(list_filter(e.edges[2:len(e.edges) - 1], lambda x: x <= k.value)) AS bin
  FROM k JOIN e ON e.feature = k.feature),
n AS (SELECT feature, count_if(side = 'baseline') AS nb, count_if(side = 'current') AS nc FROM b GROUP BY feature),
grid AS (SELECT feature, unnest(range(len(edges) - 1)) AS bin FROM e),
cnt AS (SELECT feature, bin, count_if(side = 'baseline') AS cb, count_if(side = 'current') AS cc
        FROM b GROUP BY feature, bin),
sh AS (
  SELECT g.feature, coalesce(cnt.cb, 0) / n.nb AS e0, coalesce(cnt.cc, 0) / n.nc AS a0
  FROM grid g JOIN n ON n.feature = g.feature LEFT JOIN cnt ON cnt.feature = g.feature AND cnt.bin = g.bin),
t AS (
  SELECT feature, sum((a - e) * ln(a / e)) AS psi
  FROM (SELECT feature, CASE WHEN e0 = 0 THEN 1e-6 ELSE e0 END AS e, CASE WHEN a0 = 0 THEN 1e-6 ELSE a0 END AS a
        FROM sh)
  GROUP BY feature)
SELECT feature, psi,
       CASE WHEN psi < 0.10 THEN 'stable' WHEN psi < 0.25 THEN 'moderate drift' ELSE 'major drift' END AS band,
       row_number() OVER (ORDER BY psi DESC, feature)::INT AS rank
FROM t
