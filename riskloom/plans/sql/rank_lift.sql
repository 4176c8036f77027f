-- Lift in ten equal groups of descending rank (ties by entity id) of every binary model.
WITH r AS (
  SELECT model_name, label,
         row_number() OVER (PARTITION BY model_name ORDER BY score DESC, entity_id) AS rk,
         count(*) OVER (PARTITION BY model_name) AS n,
         avg(label) OVER (PARTITION BY model_name) AS rate
  FROM labelled_scores),
g AS (
  SELECT model_name, label, rate,
         CASE WHEN n <= 1 THEN 1 ELSE greatest(1, ceil(10 * (rk - 1) / (n - 1))) END::INT AS grp
  FROM r)
SELECT model_name, grp AS "group", count(*)::BIGINT AS n, avg(label) AS bad_rate,
       avg(label) / nullif(any_value(rate), 0) AS lift
FROM g GROUP BY model_name, grp
