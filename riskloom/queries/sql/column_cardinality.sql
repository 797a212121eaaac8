WITH $stored_cells,
frequencies AS (
    SELECT source_name, column_name, count(*) AS n
    FROM stored_cells
    WHERE value IS NOT NULL
    GROUP BY source_name, column_name, value
)
SELECT column_name, count(n) AS n_distinct, coalesce(max(n), 0) AS top_count
FROM table_columns
LEFT JOIN frequencies USING (source_name, column_name)
WHERE source_name = 'application_train'
GROUP BY column_name
