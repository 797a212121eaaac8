WITH $latest_staged
SELECT sk_id_curr,
       target,
       text_values,
       bigint_values,
       dec_values,
       CASE WHEN sk_id_curr IN (SELECT sk_id_curr FROM application_train) THEN 'updated'
            ELSE 'inserted' END AS merge_action,
       row_id
FROM latest
UNION ALL
SELECT sk_id_curr, target, $listed, 'kept', NULL
FROM application_train
ANTI JOIN latest USING (sk_id_curr)
