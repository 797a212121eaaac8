WITH $typed_staged
SELECT sk_id_curr, target, text_values, bigint_values, dec_values, row_id
FROM valid_rows
QUALIFY count(*) OVER (PARTITION BY sk_id_curr) = 1
