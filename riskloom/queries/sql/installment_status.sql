SELECT *,
       CASE WHEN paid_amount IS NULL THEN 'unpaid'
            WHEN paid_amount < due_amount THEN 'underpaid'
            WHEN paid_day > due_day THEN 'late'
            ELSE 'paid' END AS status
FROM (
    SELECT sk_id_curr,
           loan_id,
           installment_no,
           count(*) AS n_postings,
           max(due_day) AS due_day,
           max(paid_day) AS paid_day,
           max(due_amount) AS due_amount,
           sum(paid_amount)::DECIMAL(24, 3) AS paid_amount
    FROM (SELECT DISTINCT * FROM installments_payments)
    GROUP BY ALL
)
