WITH installments AS (
    SELECT loan_id, max(due_amount) AS due, sum(paid_amount) AS paid
    FROM (SELECT DISTINCT * FROM installments_payments)
    GROUP BY loan_id, installment_no
),
loans AS (
    SELECT loan_id,
           sk_id_curr,
           product_type,
           count(i.loan_id) AS n,
           coalesce(sum(due), 0) AS due,
           coalesce(sum(paid), 0) AS paid
    FROM (SELECT DISTINCT * FROM previous_application WHERE lower(trim(status, ' ')) = 'approved')
    LEFT JOIN installments i USING (loan_id)
    GROUP BY ALL
)
SELECT sk_id_curr,
       product_type,
       count(*) AS n_loans,
       count(*) FILTER (n = 0) AS n_without_postings,
       count(*) FILTER (paid < due) AS n_short,
       sum(due)::DECIMAL(24, 3) AS total_due,
       sum(paid)::DECIMAL(24, 3) AS total_paid,
       sum(greatest(due - paid, 0))::DECIMAL(24, 3) AS shortfall
FROM loans
GROUP BY ALL
