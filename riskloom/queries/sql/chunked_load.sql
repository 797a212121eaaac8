WITH $file_fields
SELECT file_name,
       (record_no - 1) // 50000 + 1 AS batch_no,
       source_name,
       min(line_no) AS first_line,
       max(line_no) AS last_line,
       count(*) - count(reason) AS n_rows,
       count(reason) AS n_malformed
FROM records
GROUP BY ALL
