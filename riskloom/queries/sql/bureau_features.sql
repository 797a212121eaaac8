SELECT sk_id_curr,
       count(*) AS bureau_n_credits,
       count(*) FILTER (lower(trim(status, ' ')) = 'active') AS bureau_n_active,
       sum(credit_amount)::DECIMAL(24, 3) AS bureau_total_credit,
       sum(debt_amount)::DECIMAL(24, 3) AS bureau_total_debt,
       sum(debt_amount) / nullif(sum(credit_amount), 0) AS bureau_debt_ratio,
       max(days_overdue) AS bureau_max_overdue,
       max(opened_day) AS bureau_last_opened
FROM (SELECT DISTINCT * FROM bureau)
GROUP BY sk_id_curr
