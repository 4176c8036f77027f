-- Pairs of accounts sharing a device, IP or phone value held by 2 to 100 accounts; weight = attributes shared.
WITH h AS (
  SELECT account_id, 'device_id' AS attr, device_id AS value FROM account_identities WHERE device_id IS NOT NULL
  UNION ALL SELECT account_id, 'ip_address', ip_address FROM account_identities WHERE ip_address IS NOT NULL
  UNION ALL SELECT account_id, 'phone', phone FROM account_identities WHERE phone IS NOT NULL),
k AS (SELECT attr, value FROM h GROUP BY attr, value HAVING count(*) BETWEEN 2 AND 100),
m AS (SELECT h.* FROM h JOIN k USING (attr, value))
SELECT a.account_id AS src, b.account_id AS dst, count(DISTINCT a.attr)::INT AS weight
FROM m a JOIN m b ON a.attr = b.attr AND a.value = b.value AND a.account_id < b.account_id
GROUP BY a.account_id, b.account_id
