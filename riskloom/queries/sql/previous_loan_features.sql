SELECT sk_id_curr,
       count(*) AS prev_n_applications,
       count(*) FILTER (state = 'approved') / count(*) AS prev_approval_rate,
       count(*) FILTER (state = 'refused') / count(*) AS prev_refusal_rate,
       sum(granted_amount) FILTER (state = 'approved' AND requested_amount IS NOT NULL)
           / nullif(
               sum(requested_amount) FILTER (state = 'approved' AND granted_amount IS NOT NULL), 0
           ) AS prev_granted_ratio,
       first(state ORDER BY decision_day DESC NULLS LAST, loan_id DESC) AS prev_latest_status
FROM (SELECT DISTINCT *, lower(trim(status, ' ')) AS state FROM previous_application)
GROUP BY sk_id_curr
