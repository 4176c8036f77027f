-- Realised loss given default among defaulted loans: count, mean, median and near-zero share.
SELECT count(*)::BIGINT AS n, avg(loss_given_default) AS mean_lgd, median(loss_given_default) AS median_lgd,
       avg(CASE WHEN loss_given_default <= 0.05 THEN 1.0 ELSE 0.0 END) AS share_near_zero
FROM loan_book WHERE default_flag = 1 AND loss_given_default IS NOT NULL
