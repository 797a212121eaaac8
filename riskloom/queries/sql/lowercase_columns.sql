WITH $file_fields
SELECT n.file_name, ordinal, items[ordinal] AS header_name, column_name
FROM header_names n
JOIN headers h ON h.file_name = n.file_name
JOIN split_lines l ON l.file_name = n.file_name AND line_no = header_line_no
