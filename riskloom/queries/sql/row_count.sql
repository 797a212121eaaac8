SELECT count(*) AS n_rows FROM application_train
