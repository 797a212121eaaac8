WITH $applicant_cells,
$table_columns,
present AS (
    SELECT sk_id_curr, column_name, ordinal, value::DOUBLE AS value
    FROM numbers
    JOIN table_columns USING (column_name)
    WHERE source_name = 'application_train' AND value IS NOT NULL
)
SELECT a.column_name AS column_a,
       b.column_name AS column_b,
       count(*) AS n_rows,
       corr(a.value, b.value) AS correlation
FROM present a
JOIN present b ON a.sk_id_curr = b.sk_id_curr AND a.ordinal < b.ordinal
GROUP BY ALL
HAVING n_rows >= 3 AND min(a.value) < max(a.value) AND min(b.value) < max(b.value) AND abs(correlation) >= 0.9
