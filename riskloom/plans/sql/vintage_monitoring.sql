-- Default rate, mean PD, AUC and drift against the first vintage of the boosted PD model per origination quarter.
WITH s AS (
  SELECT date_trunc('quarter', origination_date)::DATE AS vintage, score, label
  FROM pd_scored_loans WHERE model_name = 'pd_boosted'),
r AS (
  SELECT vintage, score, label,
         rank() OVER (PARTITION BY vintage ORDER BY score)
           + (count(*) OVER (PARTITION BY vintage, score) - 1) / 2.0 AS ar
  FROM s),
a AS (
  SELECT vintage, count(*)::BIGINT AS n, avg(label) AS default_rate, avg(score) AS mean_pd,
         CASE WHEN sum(label) = 0 OR sum(1 - label) = 0 THEN NULL
              ELSE (sum(CASE WHEN label = 1 THEN ar ELSE 0 END) - sum(label) * (sum(label) + 1) / 2.0)
                   / (sum(label)::DOUBLE * sum(1 - label)) END AS auc_roc
  FROM r GROUP BY vintage),
f AS (SELECT min(vintage) AS v0 FROM s),
e AS (
  SELECT list_sort(list_distinct(['-inf'::DOUBLE]
           || quantile_cont(score, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1])[2:10] || ['inf'::DOUBLE])) AS edges
  FROM s, f WHERE s.vintage = f.v0),
b AS (SELECT s.vintage, len(list_filter(e.edges[2:len(e.edges) - 1], lambda x: x <= s.score)) AS bin FROM s, e),
base AS (SELECT b.bin, count(*) / (SELECT count(*) FROM b, f WHERE b.vintage = f.v0) AS e0
         FROM b, f WHERE b.vintage = f.v0 GROUP BY b.bin),
cur AS (SELECT vintage, bin, count(*) / sum(count(*)) OVER (PARTITION BY vintage) AS a0 FROM b GROUP BY vintage, bin),
grid AS (SELECT a.vintage, unnest(range(len(e.edges) - 1)) AS bin FROM a, e),
sh AS (
  SELECT g.vintage, coalesce(base.e0, 0) AS e0, coalesce(cur.a0, 0) AS a0
  FROM grid g LEFT JOIN base ON base.bin = g.bin LEFT JOIN cur ON cur.vintage = g.vintage AND cur.bin = g.bin),
p AS (
  SELECT vintage, sum((a - e) * ln(a / e)) AS psi
  FROM (SELECT vintage, CASE WHEN e0 = 0 THEN 1e-6 ELSE e0 END AS e, CASE WHEN a0 = 0 THEN 1e-6 ELSE a0 END AS a
        FROM sh)
  GROUP BY vintage)
SELECT a.vintage, a.n, a.default_rate, a.mean_pd, a.auc_roc, p.psi,
       CASE WHEN p.psi < 0.10 THEN 'stable' WHEN p.psi < 0.25 THEN 'moderate drift' ELSE 'major drift' END AS status
FROM a JOIN p ON p.vintage = a.vintage
