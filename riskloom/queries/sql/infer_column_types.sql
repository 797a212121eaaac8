WITH $source_profiles,
per_file AS (
    SELECT file_name,
           column_name,
           source_name,
           ordinal,
           CASE WHEN bool_and(is_integer) THEN 'int64'
                WHEN bool_and(is_number OR NOT present) THEN 'float64'
                ELSE 'object' END AS dtype
    FROM value_kinds
    JOIN header_names USING (file_name, source_name, column_name)
    GROUP BY ALL
)
SELECT *, count(DISTINCT dtype) OVER (PARTITION BY source_name, column_name) > 1 AS files_disagree
FROM per_file
