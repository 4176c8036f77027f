-- Mean squared difference between probability and outcome per probability model.
SELECT model_name, count(*)::BIGINT AS n, avg((score - label) * (score - label)) AS brier
FROM labelled_scores WHERE model_name <> 'txn_isolation' GROUP BY model_name
