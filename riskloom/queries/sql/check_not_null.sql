WITH $typed_staged
SELECT row_id, column_name, raw AS raw_value FROM typed_cells WHERE required AND missing
