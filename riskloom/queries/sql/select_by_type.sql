SELECT $text_columns FROM application_train
