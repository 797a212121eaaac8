SELECT dataset,
       sk_id_curr,
       amt_credit / nullif(amt_income_total, 0) AS credit_income_ratio,
       amt_annuity / nullif(amt_income_total, 0) AS annuity_income_ratio,
       amt_credit / nullif(amt_annuity, 0) AS credit_annuity_ratio,
       abs(days_birth / 365.25) AS age_years,
       CASE WHEN days_employed <= 0 THEN abs(days_employed / nullif(days_birth, 0)) END AS employment_age_ratio,
       list_avg([ext_source_1, ext_source_2, ext_source_3]) AS ext_source_mean
FROM (
    SELECT 'train' AS dataset, * FROM application_train
    UNION ALL BY NAME SELECT 'test' AS dataset, * FROM application_test
)
