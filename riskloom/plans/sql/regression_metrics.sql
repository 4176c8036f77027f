-- Error of the current two-stage LGD prediction against realised loss.
WITH cur AS (
  SELECT entity_id AS loan_id, score AS pred
  FROM (SELECT *, row_number() OVER (PARTITION BY model_name, entity_id
                                     ORDER BY scored_at DESC, score_id DESC) AS rn
        FROM model_scores WHERE model_name = 'lgd_two_stage') WHERE rn = 1),
j AS (SELECT c.pred, l.loss_given_default AS actual
      FROM cur c JOIN loan_book l ON l.loan_id = c.loan_id WHERE l.loss_given_default IS NOT NULL)
SELECT count(*)::BIGINT AS n, avg(abs(pred - actual)) AS mae, sqrt(avg((pred - actual) * (pred - actual))) AS rmse,
       CASE WHEN var_pop(actual) = 0 THEN NULL
            ELSE 1 - avg((pred - actual) * (pred - actual)) / var_pop(actual) END AS r2
FROM j
