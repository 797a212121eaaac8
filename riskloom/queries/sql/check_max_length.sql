WITH $typed_staged
SELECT row_id, column_name, length(rtrim(raw, ' '))::INT AS n_chars
FROM raw_cells
WHERE data_type = 'VARCHAR' AND n_chars > 100
