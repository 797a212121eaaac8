-- Every value of the eight stored tables as text, beside the list of their columns.
$table_columns,
stored_cells AS (
    SELECT 'application_train' AS source_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM application_train) $to_cells
    UNION ALL SELECT 'application_test', * FROM (SELECT COLUMNS(*)::VARCHAR FROM application_test) $to_cells
    UNION ALL SELECT 'bureau', * FROM (SELECT COLUMNS(*)::VARCHAR FROM bureau) $to_cells
    UNION ALL SELECT 'bureau_balance', * FROM (SELECT COLUMNS(*)::VARCHAR FROM bureau_balance) $to_cells
    UNION ALL SELECT 'previous_application', * FROM (SELECT COLUMNS(*)::VARCHAR FROM previous_application) $to_cells
    UNION ALL
    SELECT 'installments_payments', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM installments_payments) $to_cells
    UNION ALL SELECT 'pos_cash_balance', * FROM (SELECT COLUMNS(*)::VARCHAR FROM pos_cash_balance) $to_cells
    UNION ALL SELECT 'credit_card_balance', * FROM (SELECT COLUMNS(*)::VARCHAR FROM credit_card_balance) $to_cells
)
