SELECT * EXCLUDE (row_id) FROM ($clean_applications)
