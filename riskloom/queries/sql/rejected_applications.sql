WITH $typed_staged,
verdicts AS (
    SELECT row_id, reason, bad_columns FROM typed_rows WHERE reason IS NOT NULL
    UNION ALL
    SELECT row_id, 'repeated_key', ['sk_id_curr']
    FROM valid_rows
    QUALIFY count(*) OVER (PARTITION BY sk_id_curr) > 1
)
SELECT row_id, batch_no, reason, bad_columns FROM verdicts JOIN application_staged USING (row_id)
