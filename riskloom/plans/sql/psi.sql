-- Stability of each PD model's current scores from the first to the last origination year (baseline deciles, open ends).
WITH cur AS (
  SELECT model_name, entity_id, score
  FROM (SELECT *, row_number() OVER (PARTITION BY model_name, entity_id
                                     ORDER BY scored_at DESC, score_id DESC) AS rn
        FROM model_scores WHERE model_name IN ('pd_logistic', 'pd_boosted'))
  WHERE rn = 1),
yr AS (SELECT min(year(origination_date)) AS y0, max(year(origination_date)) AS y1 FROM loan_book),
j AS (
  SELECT c.model_name, c.score,
         CASE WHEN year(l.origination_date) = yr.y0 THEN 'baseline'
              WHEN year(l.origination_date) = yr.y1 THEN 'current' END AS side
  FROM cur c JOIN loan_book l ON l.loan_id = c.entity_id CROSS JOIN yr),
s AS (SELECT * FROM j WHERE side IS NOT NULL),
e AS (
  SELECT model_name,
         list_sort(list_distinct(['-inf'::DOUBLE]
           || quantile_cont(score, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1])[2:10] || ['inf'::DOUBLE])) AS edges
  FROM s WHERE side = 'baseline' GROUP BY model_name),
b AS (
  SELECT s.model_name, s.side, len(list_filter(e.edges[2:len(e.edges) - 1], lambda x: x <= s.score)) AS bin
  FROM s JOIN e ON e.model_name = s.model_name),
n AS (
  SELECT model_name, count_if(side = 'baseline') AS nb, count_if(side = 'current') AS nc FROM b GROUP BY model_name),
grid AS (SELECT model_name, unnest(range(len(edges) - 1)) AS bin FROM e),
cnt AS (
  SELECT model_name, bin, count_if(side = 'baseline') AS cb, count_if(side = 'current') AS cc
  FROM b GROUP BY model_name, bin),
sh AS (
  SELECT g.model_name, coalesce(cnt.cb, 0) / n.nb AS e0, coalesce(cnt.cc, 0) / n.nc AS a0
  FROM grid g JOIN n ON n.model_name = g.model_name
  LEFT JOIN cnt ON cnt.model_name = g.model_name AND cnt.bin = g.bin),
t AS (
  SELECT model_name, sum((a - e) * ln(a / e)) AS psi
  FROM (SELECT model_name, CASE WHEN e0 = 0 THEN 1e-6 ELSE e0 END AS e, CASE WHEN a0 = 0 THEN 1e-6 ELSE a0 END AS a
        FROM sh)
  GROUP BY model_name)
SELECT t.model_name, n.nb::BIGINT AS n_baseline, n.nc::BIGINT AS n_current, t.psi,
       CASE WHEN t.psi < 0.10 THEN 'stable' WHEN t.psi < 0.25 THEN 'moderate drift' ELSE 'major drift' END AS status
FROM t JOIN n ON n.model_name = t.model_name
