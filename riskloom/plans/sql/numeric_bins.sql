-- Right-closed decile bins of every numeric loan input (repeated edges removed, the first bin holds the minimum).
WITH e AS (
  SELECT feature, list_sort(list_distinct(quantile_cont(value, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1])))
         AS edges
  FROM numeric_loan_values GROUP BY feature)
SELECT v.loan_id, v.default_flag, v.feature, v.value,
       len(list_filter(e.edges[2:len(e.edges) - 1], lambda x: x < v.value)) AS bin, e.edges
FROM numeric_loan_values v JOIN e ON e.feature = v.feature
WHERE len(e.edges) >= 2
