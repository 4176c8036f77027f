-- Per model and distinct score: counts of each class at or above the score, and class totals.
WITH d AS (
  SELECT model_name, score, sum(label) AS pos, sum(1 - label) AS neg
  FROM labelled_scores GROUP BY model_name, score)
SELECT model_name, score, pos, neg,
       sum(pos) OVER (PARTITION BY model_name ORDER BY score DESC) AS tp,
       sum(neg) OVER (PARTITION BY model_name ORDER BY score DESC) AS fp,
       sum(pos) OVER (PARTITION BY model_name) AS p_total,
       sum(neg) OVER (PARTITION BY model_name) AS n_total
FROM d
