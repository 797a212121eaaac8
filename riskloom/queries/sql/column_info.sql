WITH $stored_cells
SELECT source_name AS table_name,
       column_name,
       ordinal,
       replace(lower(data_type), 'varchar', 'string') AS dtype,
       count(s.column_name) AS n_rows,
       count(*) OVER (PARTITION BY source_name) AS n_columns,
       count(value) AS n_non_null,
       (n_rows - n_non_null) / nullif(n_rows, 0) AS null_fraction
FROM table_columns
LEFT JOIN stored_cells s USING (source_name, column_name)
GROUP BY source_name, column_name, ordinal, data_type
