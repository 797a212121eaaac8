WITH $applicant_cells,
quartiles AS (
    SELECT column_name, quantile_cont(value::DECIMAL(30, 6), [0.25, 0.5, 0.75]) AS q
    FROM numbers
    GROUP BY column_name
)
SELECT column_name,
       count(value) AS n_values,
       q[1]::DOUBLE AS p25,
       q[2]::DOUBLE AS p50,
       q[3]::DOUBLE AS p75,
       count(*) FILTER (value < q[1] - 1.5 * (q[3] - q[1]) OR value > q[3] + 1.5 * (q[3] - q[1])) AS n_outliers
FROM numeric_names
LEFT JOIN quartiles USING (column_name)
LEFT JOIN numbers USING (column_name)
GROUP BY column_name, q
