WITH $typed_files,
refused AS (
    SELECT file_name FROM header_names ANTI JOIN table_columns USING (source_name, column_name)
    UNION SELECT file_name FROM records WHERE reason IS NOT NULL
    UNION
    SELECT file_name
    FROM typed_rows
    WHERE reason IS NOT NULL OR sk_id_curr IN (SELECT sk_id_curr FROM application_train)
    UNION SELECT file_name FROM valid_rows GROUP BY file_name, sk_id_curr HAVING count(*) > 1
),
passing AS (SELECT * FROM valid_rows ANTI JOIN refused USING (file_name) WHERE source_name = 'application_train'),
contested AS (SELECT file_name FROM passing QUALIFY count(*) OVER (PARTITION BY sk_id_curr) > 1)
SELECT sk_id_curr, target, text_values, bigint_values, dec_values, file_name
FROM passing
ANTI JOIN contested USING (file_name)
UNION ALL SELECT sk_id_curr, target, $listed, NULL FROM application_train
