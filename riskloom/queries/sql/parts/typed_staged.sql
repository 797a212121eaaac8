$table_columns,
raw_cells AS (
    SELECT '' AS file_name, row_id, raw, c.*
    FROM (
        FROM application_staged
        UNPIVOT INCLUDE NULLS (raw FOR column_name IN (sk_id_curr, target, $text_columns, $numeric_columns))
    )
    JOIN table_columns c USING (column_name)
    WHERE source_name = 'application_train'
),
$typed_rows
