-- Scorecard features with information value of at least 0.02, ranked by IV (ties by name).
WITH iv AS (SELECT feature, sum(iv_bin) AS iv FROM woe_tables GROUP BY feature)
SELECT feature, iv, row_number() OVER (ORDER BY iv DESC, feature)::INT AS rank
FROM iv WHERE iv >= 0.02
