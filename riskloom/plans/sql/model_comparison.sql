-- Champion (logistic) against challenger (boosted) PD model on the out-of-time loans.
WITH v AS (SELECT model_name, split, n, positive_rate, auc_roc, gini, psi FROM validation_suite),
ch_dev AS (SELECT * FROM v WHERE model_name = 'pd_boosted' AND split = 'dev'),
ch_oot AS (SELECT * FROM v WHERE model_name = 'pd_boosted' AND split = 'oot'),
cp_oot AS (SELECT * FROM v WHERE model_name = 'pd_logistic' AND split = 'oot')
SELECT ch_dev.n AS n_dev, ch_oot.n AS n_oot, ch_dev.positive_rate AS dev_default_rate,
       ch_oot.positive_rate AS oot_default_rate, cp_oot.auc_roc AS champion_oot_auc,
       ch_oot.auc_roc AS challenger_oot_auc, ch_oot.gini AS challenger_oot_gini, ch_oot.psi AS challenger_psi,
       CASE WHEN ch_oot.auc_roc > cp_oot.auc_roc THEN 'pd_boosted' ELSE 'pd_logistic' END AS winner
FROM ch_dev, ch_oot, cp_oot
