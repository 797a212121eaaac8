WITH $typed_staged
SELECT *
FROM (SELECT row_id, column_name, CASE WHEN NOT missing THEN raw END AS present FROM typed_cells)
PIVOT (max(present) FOR column_name IN ($text_columns))
