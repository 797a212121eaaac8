table_columns AS (
    SELECT table_name AS source_name,
           column_name,
           ordinal_position::INT AS ordinal,
           data_type,
           column_name IN (
               'sk_id_curr', 'target', 'credit_id', 'loan_id', 'payment_id', 'installment_no', 'month_offset',
               'posted_at'
           ) AS required
    FROM information_schema.columns
    WHERE table_name IN (
        'application_train', 'application_test', 'bureau', 'bureau_balance', 'previous_application',
        'installments_payments', 'pos_cash_balance', 'credit_card_balance'
    )
)
