SELECT column_name, null_fraction FROM ($column_info) WHERE table_name = 'application_train'
