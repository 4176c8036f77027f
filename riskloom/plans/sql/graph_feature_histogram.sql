-- Fifteen equal-width bins of degree, weighted degree and group size per label, on a range shared by both labels.
WITH v AS (
  SELECT is_fraud, 'degree' AS feature, degree::DOUBLE AS x FROM account_graph_features
  UNION ALL SELECT is_fraud, 'weighted_degree', weighted_degree::DOUBLE FROM account_graph_features
  UNION ALL SELECT is_fraud, 'component_size', component_size::DOUBLE FROM account_graph_features),
r AS (SELECT feature, min(x) AS lo, max(x) AS hi FROM v GROUP BY feature),
b AS (
  SELECT v.feature, v.is_fraud,
         CASE WHEN r.hi = r.lo THEN 0
              ELSE len(list_filter(range(1, 15), lambda i: r.lo + i * ((r.hi - r.lo) / 15) <= v.x)) END AS bin
  FROM v JOIN r ON r.feature = v.feature),
c AS (SELECT feature, is_fraud, bin, count(*) AS cnt FROM b GROUP BY feature, is_fraud, bin),
grid AS (
  SELECT r.feature, l.is_fraud, r.lo, r.hi, unnest(range(15)) AS bin
  FROM r, (SELECT DISTINCT is_fraud FROM v) l)
SELECT g.feature, g.is_fraud::INT AS is_fraud, g.bin::INT AS bin, g.lo + g.bin * ((g.hi - g.lo) / 15) AS lower,
       CASE WHEN g.bin = 14 THEN g.hi ELSE g.lo + (g.bin + 1) * ((g.hi - g.lo) / 15) END AS upper,
       coalesce(c.cnt, 0)::BIGINT AS count
FROM grid g LEFT JOIN c ON c.feature = g.feature AND c.is_fraud = g.is_fraud AND c.bin = g.bin
