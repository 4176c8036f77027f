-- Four confusion cells per model at threshold 0.5 (predicted 1 when score >= 0.5), rates within the actual class.
WITH cells AS (
  SELECT m.model_name, a.actual, p.predicted
  FROM (SELECT DISTINCT model_name FROM labelled_scores) m,
       (VALUES (0), (1)) a(actual), (VALUES (0), (1)) p(predicted)),
c AS (
  SELECT model_name, label AS actual, CASE WHEN score >= 0.5 THEN 1 ELSE 0 END AS predicted, count(*) AS n
  FROM labelled_scores GROUP BY ALL)
SELECT cells.model_name, cells.actual, cells.predicted, coalesce(c.n, 0)::BIGINT AS n,
       coalesce(coalesce(c.n, 0) / nullif(sum(coalesce(c.n, 0)) OVER (PARTITION BY cells.model_name, cells.actual), 0), 0.0) AS rate
FROM cells LEFT JOIN c USING (model_name, actual, predicted)
