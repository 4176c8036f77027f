-- Lift per score-decile bin of every binary model, riskiest bin first, with running capture shares.
WITH e AS (
  SELECT model_name,
         list_sort(list_distinct(quantile_cont(score, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1]))) AS edges
  FROM labelled_scores GROUP BY model_name),
b AS (
  SELECT s.model_name, s.label,
         len(e.edges) - 2 - len(list_filter(e.edges[2:len(e.edges) - 1], lambda x: x < s.score)) AS decile
  FROM labelled_scores s JOIN e ON e.model_name = s.model_name),
d AS (
  SELECT model_name, decile::INT AS decile, count(*)::BIGINT AS n, sum(label)::BIGINT AS bads
  FROM b GROUP BY model_name, decile)
SELECT model_name, decile, n, bads, bads / n AS bad_rate,
       (bads / n) / nullif(sum(bads) OVER (PARTITION BY model_name) / sum(n) OVER (PARTITION BY model_name), 0) AS lift,
       sum(bads) OVER (PARTITION BY model_name ORDER BY decile) / nullif(sum(bads) OVER (PARTITION BY model_name), 0)
         AS cum_bads_pct,
       sum(n) OVER (PARTITION BY model_name ORDER BY decile) / sum(n) OVER (PARTITION BY model_name) AS cum_pop_pct
FROM d
