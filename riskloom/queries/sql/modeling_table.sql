WITH listed_applicants AS (
    SELECT 'train' AS dataset, sk_id_curr, target, $listed FROM application_train
    UNION ALL SELECT 'test', sk_id_curr, NULL, $listed FROM application_test
) $joined_features

