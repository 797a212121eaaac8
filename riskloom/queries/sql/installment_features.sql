SELECT sk_id_curr,
       count(*) AS inst_n_due,
       count(*) FILTER (days_late > 0) / count(*) AS inst_late_share,
       count(*) FILTER (paid_amount < due_amount) / count(*) AS inst_underpaid_share,
       count(*) FILTER (paid_amount IS NULL) / count(*) AS inst_unpaid_share,
       avg(days_late) AS inst_mean_days_late,
       max(days_late) AS inst_max_days_late,
       sum(coalesce(paid_amount, 0)) FILTER (due_amount IS NOT NULL) / nullif(sum(due_amount), 0) AS inst_paid_ratio
FROM (
    SELECT *, CASE WHEN paid_day > due_day THEN paid_day - due_day WHEN paid_day <= due_day THEN 0 END AS days_late
    FROM ($installment_status)
)
GROUP BY sk_id_curr
