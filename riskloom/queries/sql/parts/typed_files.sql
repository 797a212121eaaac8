$table_columns,
$file_fields,
raw_cells AS (
    SELECT file_name, line_no AS row_id, raw, c.*
    FROM records
    JOIN table_columns c USING (source_name)
    LEFT JOIN fields USING (source_name, file_name, line_no, column_name)
    WHERE reason IS NULL
),
$typed_rows
