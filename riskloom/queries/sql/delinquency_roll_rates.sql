WITH months AS (
    SELECT credit_id,
           month_offset::HUGEINT AS month_offset,
           max(days_past_due) AS delay,
           CASE WHEN delay IS NULL THEN 'unknown'
                WHEN delay > 90 THEN '91+'
                WHEN delay > 60 THEN '61-90'
                WHEN delay > 30 THEN '31-60'
                WHEN delay > 0 THEN '1-30'
                ELSE 'current' END AS stage
    FROM bureau_balance
    GROUP BY credit_id, month_offset
)
SELECT a.stage AS from_stage,
       b.stage AS to_stage,
       count(*) AS n_moves,
       count(*) / sum(count(*)) OVER (PARTITION BY a.stage) AS roll_rate
FROM months a
JOIN months b ON a.credit_id = b.credit_id AND a.month_offset + 1 = b.month_offset
GROUP BY a.stage, b.stage
