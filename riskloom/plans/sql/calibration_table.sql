-- Mean outcome against mean probability in right-closed score-decile bins of every probability model.
WITH s AS (
  SELECT * FROM labelled_scores WHERE model_name IN ('pd_logistic', 'pd_boosted', 'app_boosted', 'txn_boosted')),
e AS (
  SELECT model_name,
         list_sort(list_distinct(quantile_cont(score, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1]))) AS edges
  FROM s GROUP BY model_name),
b AS (
  SELECT s.model_name, s.score, s.label,
         len(list_filter(e.edges[2:len(e.edges) - 1], lambda x: x < s.score)) AS bin
  FROM s JOIN e ON e.model_name = s.model_name)
SELECT model_name, bin::INT AS bin, count(*)::BIGINT AS n, avg(label) AS actual_rate, avg(score) AS predicted_rate,
       abs(avg(label) - avg(score)) AS abs_error
FROM b GROUP BY model_name, bin
