WITH $applicant_cells,
outcomes AS (SELECT column_name, value::DOUBLE AS value, (target = 1)::INT AS outcome FROM numbers)
SELECT column_name,
       count(value) AS n_present,
       nullif(corr(value, outcome), 'NaN') AS correlation,
       avg(outcome) FILTER (value IS NOT NULL) AS default_rate_present,
       avg(outcome) FILTER (value IS NULL) AS default_rate_missing
FROM numeric_names
LEFT JOIN outcomes USING (column_name)
GROUP BY column_name
