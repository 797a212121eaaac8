WITH $applicant_cells,
means AS (SELECT column_name, avg(value) AS mean FROM numbers GROUP BY column_name),
codes AS (
    SELECT column_name,
           value,
           row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) - 1 AS code
    FROM all_texts
    WHERE dataset = 'train' AND value IS NOT NULL
    GROUP BY column_name, value
),
imputed AS (
    SELECT dataset, sk_id_curr, list(coalesce(value::DOUBLE, mean, 0) ORDER BY place) AS numeric_values
    FROM (
        SELECT *,
               list_position(
                   ['amt_income_total', 'amt_credit', 'amt_annuity', 'days_birth', 'own_car_age',
                    'ext_source_1', 'ext_source_2', 'ext_source_3'],
                   column_name
               ) AS place
        FROM all_numbers
    )
    LEFT JOIN means USING (column_name)
    WHERE place > 0
    GROUP BY ALL
),
coded AS (
    SELECT dataset, sk_id_curr, list(coalesce(code, n_codes, 0)::INT ORDER BY place) AS category_codes
    FROM (
        SELECT *,
               list_position(
                   ['code_gender', 'name_income_type', 'occupation_type', 'organization_type'], column_name
               ) AS place
        FROM all_texts
    )
    LEFT JOIN codes USING (column_name, value)
    LEFT JOIN (SELECT column_name, count(*) AS n_codes FROM codes GROUP BY column_name) USING (column_name)
    WHERE place > 0
    GROUP BY ALL
)
SELECT * FROM imputed JOIN coded USING (dataset, sk_id_curr)
