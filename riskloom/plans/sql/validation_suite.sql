-- AUC, Gini, KS, Brier score per PD model and time split, and each model's dev-to-oot score stability.
WITH r AS (
  SELECT model_name, split, score, label,
         rank() OVER (PARTITION BY model_name, split ORDER BY score)
           + (count(*) OVER (PARTITION BY model_name, split, score) - 1) / 2.0 AS ar
  FROM pd_scored_loans),
a AS (
  SELECT model_name, split, count(*)::BIGINT AS n, avg(label) AS positive_rate,
         avg((score - label) * (score - label)) AS brier,
         CASE WHEN sum(label) = 0 OR sum(1 - label) = 0 THEN NULL
              ELSE (sum(CASE WHEN label = 1 THEN ar ELSE 0 END) - sum(label) * (sum(label) + 1) / 2.0)
                   / (sum(label)::DOUBLE * sum(1 - label)) END AS auc_roc
  FROM r GROUP BY model_name, split),
d AS (SELECT model_name, split, score, sum(label) AS pos, sum(1 - label) AS neg
      FROM pd_scored_loans GROUP BY model_name, split, score),
lad AS (
  SELECT model_name, split,
         sum(pos) OVER (PARTITION BY model_name, split ORDER BY score DESC) AS tp,
         sum(neg) OVER (PARTITION BY model_name, split ORDER BY score DESC) AS fp,
         sum(pos) OVER (PARTITION BY model_name, split) AS p_total,
         sum(neg) OVER (PARTITION BY model_name, split) AS n_total
  FROM d),
k AS (SELECT model_name, split, max(abs(tp / greatest(p_total, 1) - fp / greatest(n_total, 1))) AS ks
      FROM lad GROUP BY model_name, split),
e AS (
  SELECT model_name,
         list_sort(list_distinct(['-inf'::DOUBLE]
           || quantile_cont(score, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1])[2:10] || ['inf'::DOUBLE])) AS edges
  FROM pd_scored_loans WHERE split = 'dev' GROUP BY model_name),
b AS (
  SELECT s.model_name, s.split, len(list_filter(e.edges[2:len(e.edges) - 1], lambda x: x <= s.score)) AS bin
  FROM pd_scored_loans s JOIN e ON e.model_name = s.model_name),
nn AS (SELECT model_name, count_if(split = 'dev') AS nb, count_if(split = 'oot') AS nc FROM b GROUP BY model_name),
grid AS (SELECT model_name, unnest(range(len(edges) - 1)) AS bin FROM e),
cnt AS (SELECT model_name, bin, count_if(split = 'dev') AS cb, count_if(split = 'oot') AS cc
        FROM b GROUP BY model_name, bin),
sh AS (
  SELECT g.model_name, coalesce(cnt.cb, 0) / nn.nb AS e0, coalesce(cnt.cc, 0) / nn.nc AS a0
  FROM grid g JOIN nn ON nn.model_name = g.model_name
  LEFT JOIN cnt ON cnt.model_name = g.model_name AND cnt.bin = g.bin),
p AS (
  SELECT model_name, sum((a - e) * ln(a / e)) AS psi
  FROM (SELECT model_name, CASE WHEN e0 = 0 THEN 1e-6 ELSE e0 END AS e, CASE WHEN a0 = 0 THEN 1e-6 ELSE a0 END AS a
        FROM sh)
  GROUP BY model_name)
SELECT a.model_name, a.split, a.n, a.positive_rate, a.auc_roc, 2 * a.auc_roc - 1 AS gini, k.ks, a.brier, p.psi
FROM a JOIN k ON k.model_name = a.model_name AND k.split = a.split
LEFT JOIN p ON p.model_name = a.model_name
