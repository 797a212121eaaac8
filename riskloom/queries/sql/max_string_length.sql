WITH $source_profiles
SELECT column_name,
       CASE WHEN n_present < n_rows THEN greatest(max_present_length, 3) ELSE max_present_length END AS max_length,
       max_present_length
FROM source_profiles
WHERE source_name = 'application_train' AND dtype = 'object'
