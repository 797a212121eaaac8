WITH $typed_staged
SELECT row_id, target FROM typed_rows
