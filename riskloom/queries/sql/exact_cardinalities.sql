WITH $stored_cells
SELECT source_name AS table_name, column_name, count(value) AS n_non_null, count(DISTINCT value) AS n_distinct
FROM table_columns
LEFT JOIN stored_cells USING (source_name, column_name)
GROUP BY ALL
