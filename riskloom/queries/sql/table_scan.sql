SELECT * FROM application_train
