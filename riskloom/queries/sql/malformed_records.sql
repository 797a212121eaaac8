WITH $file_fields
SELECT file_name, line_no, reason, line_text FROM records WHERE reason IS NOT NULL
