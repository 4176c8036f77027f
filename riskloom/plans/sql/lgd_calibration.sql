-- Mean realised against mean predicted LGD in right-closed prediction-decile bins, lowest predictions first.
WITH cur AS (
  SELECT entity_id AS loan_id, score AS pred
  FROM (SELECT *, row_number() OVER (PARTITION BY model_name, entity_id
                                     ORDER BY scored_at DESC, score_id DESC) AS rn
        FROM model_scores WHERE model_name = 'lgd_two_stage') WHERE rn = 1),
j AS (SELECT c.pred, l.loss_given_default AS actual
      FROM cur c JOIN loan_book l ON l.loan_id = c.loan_id WHERE l.loss_given_default IS NOT NULL),
e AS (SELECT list_sort(list_distinct(quantile_cont(pred, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1]))) AS edges
      FROM j),
b AS (SELECT j.pred, j.actual, len(list_filter(e.edges[2:len(e.edges) - 1], lambda x: x < j.pred)) AS decile
      FROM j, e)
SELECT decile::INT AS decile, count(*)::BIGINT AS n, avg(actual) AS actual_lgd, avg(pred) AS predicted_lgd,
       abs(avg(actual) - avg(pred)) AS abs_error
FROM b GROUP BY decile
