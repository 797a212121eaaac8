$typed_staged,
latest AS (
    SELECT v.sk_id_curr,
           v.target,
           text_values,
           bigint_values,
           dec_values,
           row_id,
           extracted_at,
           count(*) OVER (PARTITION BY v.sk_id_curr) AS n_versions
    FROM valid_rows v
    JOIN application_staged USING (row_id)
    QUALIFY row_number() OVER (PARTITION BY v.sk_id_curr ORDER BY extracted_at DESC, row_id DESC) = 1
)
