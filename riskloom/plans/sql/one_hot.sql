-- Indicators of every loan category level except the first sorted one; NULL and unseen values give zeros.
WITH c AS (
  SELECT loan_id, 'home_ownership' AS feature, upper(trim(home_ownership)) AS v FROM loan_book
  UNION ALL SELECT loan_id, 'loan_purpose', loan_purpose FROM loan_book),
lv AS (
  SELECT feature, level FROM (
    SELECT feature, v AS level, row_number() OVER (PARTITION BY feature ORDER BY v COLLATE "binary") AS k
    FROM (SELECT DISTINCT feature, v FROM c WHERE v IS NOT NULL))
  WHERE k > 1)
SELECT c.loan_id, lv.feature || '_' || lv.level AS indicator,
       CASE WHEN c.v = lv.level THEN 1 ELSE 0 END::INT AS value
FROM c JOIN lv ON lv.feature = c.feature
