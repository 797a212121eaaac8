WITH $stored_cells
SELECT source_name AS table_name,
       column_name,
       count(s.column_name) - count(number) AS n_null,
       count(number) AS n_values,
       min(number) AS min_value,
       max(number) AS max_value,
       avg(number) AS mean_value,
       stddev_samp(number) AS std_value
FROM table_columns
LEFT JOIN (SELECT *, try_cast(value AS DOUBLE) AS number FROM stored_cells) s USING (source_name, column_name)
WHERE data_type NOT IN ('VARCHAR', 'TIMESTAMP')
    AND column_name NOT IN ('sk_id_curr', 'credit_id', 'loan_id', 'payment_id')
GROUP BY source_name, column_name
