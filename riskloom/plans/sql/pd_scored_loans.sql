-- Current score of both PD models per loan with its outcome, origination date and time split (last six months out of time).
WITH cur AS (
  SELECT model_name, entity_id, score
  FROM (SELECT *, row_number() OVER (PARTITION BY model_name, entity_id
                                     ORDER BY scored_at DESC, score_id DESC) AS rn
        FROM model_scores WHERE model_name IN ('pd_logistic', 'pd_boosted'))
  WHERE rn = 1),
c AS (SELECT (max(origination_date) - INTERVAL 6 MONTH)::DATE AS cutoff FROM loan_book)
SELECT cur.model_name, l.loan_id, cur.score, l.default_flag AS label, l.origination_date,
       CASE WHEN l.origination_date <= c.cutoff THEN 'dev' ELSE 'oot' END AS split
FROM cur JOIN loan_book l ON l.loan_id = cur.entity_id CROSS JOIN c
