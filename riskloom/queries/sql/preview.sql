SELECT * FROM application_train ORDER BY sk_id_curr LIMIT 5
