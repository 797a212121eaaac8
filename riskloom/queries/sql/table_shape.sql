SELECT DISTINCT table_name, n_rows, n_columns FROM ($column_info)
