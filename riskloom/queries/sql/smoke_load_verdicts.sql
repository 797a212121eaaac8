-- The trial loads without the wording of their errors.
WITH $typed_files,
tried AS (
    SELECT r.file_name, count(*) AS n_read, count(DISTINCT sk_id_curr) AS n_good
    FROM records r
    LEFT JOIN valid_rows v ON v.file_name = r.file_name AND row_id = line_no
    WHERE record_no <= 100
    GROUP BY ALL
),
strangers AS (
    SELECT file_name, count(*) AS n_unknown
    FROM header_names
    ANTI JOIN table_columns USING (source_name, column_name)
    GROUP BY file_name
)
SELECT file_name,
       coalesce(n_read = n_good, true) AND n_unknown IS NULL AS passed,
       coalesce(n_read, 0) AS n_read,
       CASE WHEN passed THEN coalesce(n_read, 0) ELSE 0 END AS n_loaded
FROM headers
LEFT JOIN tried USING (file_name)
LEFT JOIN strangers USING (file_name)
WHERE source_name = 'application_train'
