WITH $typed_staged
SELECT *
FROM (SELECT row_id, column_name, as_decimal FROM typed_cells)
PIVOT (max(as_decimal) FOR column_name IN ($decimal_columns))
