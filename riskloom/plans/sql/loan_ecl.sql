-- Per-loan expected credit loss, month by month, with balances from the payment recurrence.
WITH cur AS (
  SELECT entity_id AS loan_id, score AS pd_12m, baseline_score AS pd_origination
  FROM (SELECT *, row_number() OVER (PARTITION BY model_name, entity_id
                                     ORDER BY scored_at DESC, score_id DESC) AS rn
        FROM model_scores WHERE model_name = 'pd_logistic') WHERE rn = 1),
d AS (SELECT * FROM loan_book WHERE default_flag = 1 AND loss_given_default IS NOT NULL),
seg AS (SELECT loan_purpose, avg(loss_given_default) AS seg_lgd FROM d GROUP BY loan_purpose),
ov AS (SELECT avg(loss_given_default) AS ov_lgd FROM d),
s AS (
  SELECT l.loan_id, l.loan_amount AS a, l.interest_rate / 1200.0 AS r, l.term_months AS n, c.pd_12m,
         CASE WHEN l.default_flag = 1 THEN 3
              WHEN (c.pd_origination IS NOT NULL AND c.pd_12m / greatest(c.pd_origination, 1e-6) >= 2.0)
                   OR l.num_delinquencies_2y >= 2 THEN 2 ELSE 1 END AS stage,
         coalesce(seg.seg_lgd, ov.ov_lgd) AS lgd
  FROM loan_book l JOIN cur c ON l.loan_id = c.loan_id
  LEFT JOIN seg ON l.loan_purpose = seg.loan_purpose CROSS JOIN ov),
m AS (SELECT *, unnest(generate_series(1, n)) AS t, 1 - pow(1 - pd_12m, 1.0 / 12) AS h FROM s),
b AS (
  SELECT *, CASE WHEN r = 0 THEN a * (1 - (t - 1) / n)
                 ELSE a * pow(1 + r, t - 1) - (a * r / (1 - pow(1 + r, -n))) * (pow(1 + r, t - 1) - 1) / r
            END * h * pow(1 - h, t - 1) * pow(1.05, -t / 12.0) AS term_t
  FROM m),
e AS (
  SELECT loan_id, any_value(stage) AS stage, any_value(pd_12m) AS pd_12m, any_value(lgd) AS lgd,
         any_value(a) AS exposure,
         any_value(lgd) * sum(CASE WHEN t <= 12 THEN term_t ELSE 0 END) AS ecl_12m,
         any_value(lgd) * sum(term_t) AS ecl_lifetime
  FROM b GROUP BY loan_id)
SELECT loan_id, stage, pd_12m, lgd, exposure, ecl_12m, ecl_lifetime,
       CASE stage WHEN 3 THEN lgd * exposure WHEN 2 THEN ecl_lifetime ELSE ecl_12m END AS ecl
FROM e
