WITH staged AS (SELECT count(*) AS n_staged FROM application_staged),
clean AS (SELECT count(*) AS n_clean FROM ($clean_applications))
SELECT 'staging.application_train' AS table_name, n_staged AS n_rows FROM staged
UNION ALL SELECT 'clean.application_train', n_clean FROM clean
UNION ALL SELECT 'clean.application_train_rejects', (FROM staged) - n_clean FROM clean
UNION ALL SELECT 'features.application', n_clean FROM clean
