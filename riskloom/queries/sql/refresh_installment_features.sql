SELECT *
FROM ($installment_features)
JOIN (
    SELECT sk_id_curr,
           CASE WHEN min(posted_at) >= TIMESTAMP '2024-07-01' THEN 'inserted'
                WHEN max(posted_at) < TIMESTAMP '2024-07-01' THEN 'kept'
                ELSE 'updated' END AS merge_action
    FROM installments_payments
    GROUP BY sk_id_curr
) USING (sk_id_curr)
