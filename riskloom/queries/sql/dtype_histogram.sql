WITH $source_profiles
SELECT source_name, dtype, count(*) AS n_columns, list(column_name ORDER BY column_name) AS column_names
FROM source_profiles
WHERE n_rows > 0
GROUP BY source_name, dtype
