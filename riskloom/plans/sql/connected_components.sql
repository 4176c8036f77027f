-- Smallest reachable account and group size of every account, by recursive reachability.
WITH RECURSIVE e AS (
  SELECT src AS x, dst AS y FROM shared_attribute_edges UNION ALL SELECT dst, src FROM shared_attribute_edges),
r(account_id, reach) AS (
  SELECT account_id, account_id FROM account_identities
  UNION SELECT e.y, r.reach FROM r JOIN e ON e.x = r.account_id),
c AS (SELECT account_id, min(reach) AS component_id FROM r GROUP BY account_id)
SELECT account_id, component_id, count(*) OVER (PARTITION BY component_id)::BIGINT AS component_size FROM c
