UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
