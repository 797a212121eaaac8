WITH $typed_staged
SELECT row_id,
       column_name,
       raw AS raw_value,
       CASE WHEN NOT is_number THEN 'not_number'
            WHEN data_type LIKE '%INT' AND NOT is_whole THEN 'fraction'
            ELSE 'out_of_range' END AS reason
FROM typed_cells
WHERE unfit AND data_type <> 'VARCHAR'
