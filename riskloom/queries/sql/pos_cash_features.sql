SELECT sk_id_curr,
       count(DISTINCT loan_id) AS pos_n_loans,
       count(*) AS pos_n_months,
       count(*) FILTER (days_past_due > 0) / count(*) AS pos_past_due_share,
       max(days_past_due) AS pos_max_past_due,
       (sum(installments_left) FILTER (is_latest))::BIGINT AS pos_installments_left
FROM (
    SELECT *, month_offset = max(month_offset) OVER (PARTITION BY sk_id_curr, loan_id) AS is_latest
    FROM (SELECT DISTINCT * FROM pos_cash_balance)
)
GROUP BY sk_id_curr
