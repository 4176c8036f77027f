-- Frauds caught by review queues of the top 0.5, 1, 2, 5 and 10 percent of applications by fraud score.
WITH r AS (
  SELECT label, row_number() OVER (ORDER BY score DESC, entity_id) AS rk,
         count(*) OVER () AS n, sum(label) OVER () AS p
  FROM labelled_scores WHERE model_name = 'app_boosted'),
q AS (
  SELECT pct, floor(any_value(n) * pct / 100)::BIGINT AS k, any_value(p) AS p,
         sum(CASE WHEN rk <= floor(n * pct / 100) THEN label ELSE 0 END)::BIGINT AS frauds
  FROM r JOIN (SELECT unnest([0.5, 1.0, 2.0, 5.0, 10.0]) AS pct) ON TRUE GROUP BY pct)
SELECT pct::DOUBLE AS pct, k, frauds, CASE WHEN k = 0 THEN NULL ELSE frauds / k END AS precision,
       frauds / greatest(p, 1) AS recall
FROM q
