SELECT sk_id_curr,
       count(DISTINCT credit_id) AS report_n_credits,
       count(*) AS report_n_months,
       count(*) FILTER (delay > 0) AS report_n_past_due,
       report_n_past_due / report_n_months AS report_past_due_share,
       max(delay) AS report_max_past_due
FROM (SELECT credit_id, max(days_past_due) AS delay FROM bureau_balance GROUP BY credit_id, month_offset)
JOIN (SELECT DISTINCT credit_id, sk_id_curr FROM bureau) USING (credit_id)
GROUP BY sk_id_curr
