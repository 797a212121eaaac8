WITH $typed_staged
SELECT row_id, sk_id_curr FROM typed_rows
