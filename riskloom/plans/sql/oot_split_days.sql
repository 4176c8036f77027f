-- Out-of-time split of the card feed: payments after the latest one minus 14 days are held out; copies count once.
WITH t AS (SELECT DISTINCT transaction_id, "timestamp" FROM card_transactions),
c AS (SELECT max("timestamp") - INTERVAL 14 DAY AS cutoff FROM t)
SELECT t.transaction_id, t."timestamp", CASE WHEN t."timestamp" <= c.cutoff THEN 'dev' ELSE 'oot' END AS split,
       c.cutoff
FROM t CROSS JOIN c
