WITH $typed_files
SELECT sk_id_curr, text_values, bigint_values, dec_values
FROM valid_rows
WHERE source_name = 'application_test'
QUALIFY count(*) OVER (PARTITION BY sk_id_curr) = 1
