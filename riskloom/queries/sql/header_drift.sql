WITH $table_columns,
$file_fields,
expectations AS (
    SELECT source_name, list(column_name ORDER BY ordinal) AS expected
    FROM table_columns
    GROUP BY source_name
)
SELECT file_name,
       source_name,
       [name FOR name IN expected IF NOT list_contains(names, name)] AS absent_columns,
       [name FOR name IN names IF NOT list_contains(expected, name)] AS unknown_columns,
       [name FOR name IN names IF list_contains(expected, name)]
           <> [name FOR name IN expected IF list_contains(names, name)] AS reordered,
       (SELECT count(*) FROM records r WHERE r.file_name = h.file_name) AS n_records
FROM headers h
JOIN expectations USING (source_name)
