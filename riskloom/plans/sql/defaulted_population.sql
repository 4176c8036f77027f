-- Defaulted loans with a realised loss; cured when the loss is at most 0.25.
SELECT loan_id, loss_given_default, (loss_given_default <= 0.25)::INT AS cured,
       (loss_given_default > 0.25)::INT AS severity_sample
FROM loan_book WHERE default_flag = 1 AND loss_given_default IS NOT NULL
