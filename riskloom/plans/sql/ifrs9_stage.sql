-- IFRS 9 stage of every loan with a current logistic PD: defaulted, significant PD increase or delinquent, else performing.
WITH cur AS (
  SELECT entity_id, score, baseline_score
  FROM (SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY scored_at DESC, score_id DESC) AS rn
        FROM model_scores WHERE model_name = 'pd_logistic')
  WHERE rn = 1)
SELECT l.loan_id, c.score AS pd_12m, c.baseline_score AS pd_origination,
       CASE WHEN l.default_flag = 1 THEN 3
            WHEN (c.baseline_score IS NOT NULL AND c.score / greatest(c.baseline_score, 1e-6) >= 2.0)
                 OR l.num_delinquencies_2y >= 2 THEN 2
            ELSE 1 END::INT AS stage
FROM loan_book l JOIN cur c ON c.entity_id = l.loan_id
