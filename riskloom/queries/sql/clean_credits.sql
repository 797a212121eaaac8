WITH $typed_files,
credits AS (
    SELECT DISTINCT bigint_values[1] AS credit_id,
           sk_id_curr,
           text_values[1] AS credit_type,
           text_values[2] AS status,
           bigint_values[2] AS opened_day,
           bigint_values[3] AS closed_day,
           dec_values[1] AS credit_amount,
           dec_values[2] AS debt_amount,
           bigint_values[4] AS days_overdue
    FROM valid_rows
    WHERE source_name = 'bureau'
)
SELECT * FROM credits QUALIFY count(*) OVER (PARTITION BY credit_id) = 1
