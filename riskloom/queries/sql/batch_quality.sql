WITH $typed_staged
SELECT batch_no,
       column_name,
       count(*) AS n_rows,
       count(*) FILTER (missing) AS n_missing,
       count(*) FILTER (unfit) AS n_unfit,
       avg(missing::INT) AS null_fraction
FROM typed_cells
JOIN application_staged USING (row_id)
GROUP BY ALL
