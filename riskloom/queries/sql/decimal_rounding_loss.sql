-- Unlike the Spark job, this sees only 24 decimals, and so overlooks smaller losses.
WITH $typed_staged,
losses AS (
    SELECT source_name, column_name, as_decimal, abs(try_cast(raw AS DECIMAL(37, 24)) - as_decimal) AS loss
    FROM typed_cells
)
SELECT column_name,
       count(as_decimal) AS n_values,
       count(*) FILTER (loss > 0) AS n_changed,
       count(*) FILTER (loss > 0 AND as_decimal = 0) AS n_zeroed,
       max(loss)::DOUBLE AS max_loss,
       sum(as_decimal)::DECIMAL(24, 3) AS stored_sum
FROM table_columns
LEFT JOIN losses USING (source_name, column_name)
WHERE source_name = 'application_train' AND data_type LIKE 'DECIMAL%'
GROUP BY column_name
