SELECT column_name,
       (row_number() OVER (ORDER BY n_non_null, ordinal))::INT AS missing_rank,
       n_rows - n_non_null AS n_null,
       null_fraction
FROM ($column_info)
WHERE table_name = 'application_train' AND n_rows > 0
QUALIFY missing_rank <= 15
