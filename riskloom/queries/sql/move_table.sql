SELECT sk_id_curr, target, $listed, count(*) OVER () AS n_rows
FROM application_train
ORDER BY sk_id_curr
LIMIT 5
