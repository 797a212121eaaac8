WITH uses(table_name, column_name, orphan_id) AS (
    SELECT 'bureau', 'sk_id_curr', sk_id_curr FROM bureau
    UNION ALL SELECT 'previous_application', 'sk_id_curr', sk_id_curr FROM previous_application
    UNION ALL SELECT 'installments_payments', 'sk_id_curr', sk_id_curr FROM installments_payments
    UNION ALL SELECT 'pos_cash_balance', 'sk_id_curr', sk_id_curr FROM pos_cash_balance
    UNION ALL SELECT 'credit_card_balance', 'sk_id_curr', sk_id_curr FROM credit_card_balance
    UNION ALL SELECT 'bureau_balance', 'credit_id', credit_id FROM bureau_balance
    UNION ALL SELECT 'installments_payments', 'loan_id', loan_id FROM installments_payments
    UNION ALL SELECT 'pos_cash_balance', 'loan_id', loan_id FROM pos_cash_balance
    UNION ALL SELECT 'credit_card_balance', 'loan_id', loan_id FROM credit_card_balance
),
parents(column_name, orphan_id) AS (
    SELECT 'sk_id_curr', sk_id_curr FROM application_train
    UNION SELECT 'sk_id_curr', sk_id_curr FROM application_test
    UNION SELECT 'credit_id', credit_id FROM bureau
    UNION SELECT 'loan_id', loan_id FROM previous_application
)
SELECT table_name, column_name, orphan_id, count(*) AS n_rows
FROM uses
ANTI JOIN parents USING (column_name, orphan_id)
GROUP BY ALL
