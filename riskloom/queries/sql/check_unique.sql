WITH per_key AS (
    SELECT 'application_train' AS table_name, count(*) AS n FROM application_train GROUP BY sk_id_curr
    UNION ALL SELECT 'application_test', count(*) FROM application_test GROUP BY sk_id_curr
    UNION ALL SELECT 'application_staged', count(*) FROM application_staged GROUP BY sk_id_curr
    UNION ALL SELECT 'bureau', count(*) FROM bureau GROUP BY credit_id
    UNION ALL SELECT 'bureau_balance', count(*) FROM bureau_balance GROUP BY credit_id, month_offset
    UNION ALL SELECT 'previous_application', count(*) FROM previous_application GROUP BY loan_id
    UNION ALL SELECT 'installments_payments', count(*) FROM installments_payments GROUP BY payment_id
    UNION ALL SELECT 'pos_cash_balance', count(*) FROM pos_cash_balance GROUP BY loan_id, month_offset
    UNION ALL SELECT 'credit_card_balance', count(*) FROM credit_card_balance GROUP BY loan_id, month_offset
),
$table_columns
SELECT table_name,
       coalesce(sum(n), 0)::BIGINT AS n_rows,
       count(n) AS n_distinct,
       count(*) FILTER (n > 1) AS n_repeated_keys,
       n_rows = n_distinct AS is_unique
FROM (SELECT source_name AS table_name FROM table_columns UNION SELECT 'application_staged')
LEFT JOIN per_key USING (table_name)
GROUP BY table_name
