WITH months AS (
    SELECT *, month_offset = max(month_offset) OVER (PARTITION BY sk_id_curr, loan_id) AS is_latest
    FROM (SELECT DISTINCT * FROM pos_cash_balance)
),
late_months AS (
    SELECT *,
           month_offset::HUGEINT - row_number() OVER (
               PARTITION BY sk_id_curr, loan_id ORDER BY month_offset
           ) AS spell
    FROM months
    WHERE days_past_due > 0
),
spells AS (
    SELECT sk_id_curr, count(*) AS n_months, max(month_offset) AS last_month, bool_or(is_latest) AS is_open
    FROM late_months
    GROUP BY sk_id_curr, loan_id, spell
)
SELECT sk_id_curr,
       count(n_months) AS n_spells,
       coalesce(max(n_months), 0) AS longest_spell,
       max(last_month) AS last_spell_month,
       count(*) FILTER (is_open) AS n_open_spells
FROM (SELECT DISTINCT sk_id_curr FROM months)
LEFT JOIN spells USING (sk_id_curr)
GROUP BY sk_id_curr
