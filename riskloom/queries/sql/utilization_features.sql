SELECT sk_id_curr,
       count(*) AS card_n_months,
       sum(owed) / nullif(sum(allowed), 0) AS card_utilization,
       max(owed / nullif(allowed, 0)) AS card_peak_utilization,
       first(owed / nullif(allowed, 0) ORDER BY month_offset DESC) AS card_latest_utilization,
       count(*) FILTER (owed > allowed) AS card_n_over_limit
FROM (
    SELECT sk_id_curr, month_offset, sum(balance) AS owed, sum(credit_limit) AS allowed
    FROM (SELECT DISTINCT * FROM credit_card_balance)
    WHERE balance IS NOT NULL AND credit_limit IS NOT NULL
    GROUP BY ALL
)
GROUP BY sk_id_curr
