-- Forty equal-width bins of each model's scores per class and of realised LGD; the last bin holds the maximum.
WITH v AS (
  SELECT model_name || ':' || label::VARCHAR AS series, score AS x FROM labelled_scores
  UNION ALL
  SELECT 'lgd', loss_given_default FROM loan_book
  WHERE default_flag = 1 AND loss_given_default IS NOT NULL AND NOT isnan(loss_given_default)),
r AS (SELECT series, min(x) AS lo, max(x) AS hi, count(*) AS total FROM v GROUP BY series),
b AS (
  SELECT v.series,
         CASE WHEN r.hi = r.lo THEN 0
              ELSE len(list_filter(range(1, 40), lambda i: r.lo + i * ((r.hi - r.lo) / 40) <= v.x)) END AS bin
  FROM v JOIN r ON r.series = v.series),
c AS (SELECT series, bin, count(*) AS cnt FROM b GROUP BY series, bin),
grid AS (SELECT series, lo, hi, total, unnest(range(40)) AS bin FROM r)
SELECT g.series, g.bin::INT AS bin, g.lo + g.bin * ((g.hi - g.lo) / 40) AS lower,
       CASE WHEN g.bin = 39 THEN g.hi ELSE g.lo + (g.bin + 1) * ((g.hi - g.lo) / 40) END AS upper,
       coalesce(c.cnt, 0)::BIGINT AS count,
       CASE WHEN g.hi = g.lo THEN NULL ELSE coalesce(c.cnt, 0) / (g.total * ((g.hi - g.lo) / 40)) END AS density
FROM grid g LEFT JOIN c ON c.series = g.series AND c.bin = g.bin
