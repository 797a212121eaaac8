WITH $typed_staged,
margins AS (
    SELECT s.row_id,
           sum(weight * coalesce(as_decimal, as_integer, fill_value)) AS margin,
           count(*) FILTER (unfit) > 0 AS has_unfit
    FROM application_staged s
    CROSS JOIN scorecard
    LEFT JOIN typed_cells c ON c.row_id = s.row_id AND column_name = feature
    GROUP BY ALL
),
scores AS (
    SELECT row_id, $scored
    FROM margins
    JOIN typed_rows USING (row_id)
    WHERE NOT has_unfit AND sk_id_curr IS NOT NULL
)
SELECT row_id, sk_id_curr, score, coalesce(decision, 'invalid') AS decision
FROM typed_rows
LEFT JOIN scores USING (row_id)
