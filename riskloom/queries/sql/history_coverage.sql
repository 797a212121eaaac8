WITH history(table_name, sk_id_curr) AS (
    SELECT 'bureau', sk_id_curr FROM bureau
    UNION ALL
    SELECT 'bureau_balance', sk_id_curr
    FROM bureau_balance
    JOIN (SELECT DISTINCT * FROM bureau) USING (credit_id)
    UNION ALL SELECT 'previous_application', sk_id_curr FROM previous_application
    UNION ALL SELECT 'installments_payments', sk_id_curr FROM installments_payments
    UNION ALL SELECT 'pos_cash_balance', sk_id_curr FROM pos_cash_balance
    UNION ALL SELECT 'credit_card_balance', sk_id_curr FROM credit_card_balance
),
$table_columns,
$applicant_cells,
sizes AS (
    SELECT dataset, table_name, CASE WHEN sk_id_curr IS NOT NULL THEN count(history.sk_id_curr) END AS n
    FROM (VALUES ('train'), ('test')) datasets(dataset)
    CROSS JOIN (
        SELECT DISTINCT source_name AS table_name
        FROM table_columns
        WHERE source_name NOT LIKE 'application%'
    )
    LEFT JOIN applicants USING (dataset)
    LEFT JOIN history USING (table_name, sk_id_curr)
    GROUP BY dataset, table_name, sk_id_curr
)
SELECT dataset,
       table_name,
       count(n) AS n_applicants,
       count(*) FILTER (n > 0) AS n_with_history,
       coalesce(sum(n), 0)::BIGINT AS n_rows,
       max(n) AS max_rows,
       median(n)::DOUBLE AS median_rows
FROM sizes
GROUP BY ALL
