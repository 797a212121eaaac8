[$text_columns] AS text_values,
[$bigint_columns] AS bigint_values,
[$decimal_columns] AS dec_values
