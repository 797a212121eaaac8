WITH postings AS (
    SELECT *, max(due_day) OVER installment AS final_day, max(due_amount) OVER installment AS final_amount
    FROM (SELECT DISTINCT * FROM installments_payments)
    WINDOW installment AS (PARTITION BY sk_id_curr, loan_id, installment_no)
),
installments AS (
    SELECT sk_id_curr,
           loan_id,
           installment_no,
           final_day,
           final_amount,
           coalesce(sum(paid_amount) FILTER (paid_day <= 0), 0) AS paid,
           coalesce(sum(paid_amount) FILTER (paid_day <= final_day), 0) AS paid_in_time
    FROM postings
    WHERE final_amount IS NOT NULL
    GROUP BY ALL
)
SELECT sk_id_curr,
       window_days,
       count(*) AS n_due,
       sum(final_amount)::DECIMAL(24, 3) AS amount_due,
       sum(paid)::DECIMAL(24, 3) AS amount_paid,
       count(*) FILTER (paid_in_time < final_amount) AS n_missed
FROM installments
JOIN (VALUES (90), (365), (730)) periods(window_days) ON final_day > -window_days AND final_day <= 0
GROUP BY ALL
