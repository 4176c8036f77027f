-- Nine identity-risk features per credit application.
SELECT application_id,
       (email_age_days < 30)::INT AS new_email, (phone_age_days < 60)::INT AS new_phone,
       (months_at_address < 3)::INT AS new_address, (months_at_employer < 3)::INT AS new_employer,
       (num_inquiries_6m > 8)::INT AS high_inquiries, stated_income / greatest(age, 18) AS income_age_ratio,
       (age < 30 AND stated_income > 150000)::INT AS young_high_income, ln(1 + stated_income) AS log_income,
       ((email_age_days < 30)::INT + (phone_age_days < 60)::INT + (months_at_address < 3)::INT
        + (1 - ip_country_matches_address) + (1 - ssn_age_consistent))::INT AS identity_mismatch_score
FROM loan_applications
