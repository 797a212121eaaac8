$file_fields,
value_kinds AS (
    SELECT *,
           NOT $is_missing AS present,
           $is_number AS is_number,
           regexp_full_match(raw, ' *[+-]?[0-9]+ *') AND try_cast(raw AS BIGINT) IS NOT NULL AS is_integer
    FROM fields
),
source_sizes AS (
    SELECT source_name,
           (SELECT count(*) FROM records r WHERE r.source_name = h.source_name AND reason IS NULL) AS n_rows,
           count(DISTINCT column_name) AS n_columns
    FROM header_names h
    GROUP BY source_name
),
source_profiles AS (
    SELECT source_name,
           column_name,
           n_rows,
           n_columns,
           count(*) FILTER (present) AS n_present,
           (max(length(raw)) FILTER (present))::INT AS max_present_length,
           CASE WHEN n_rows > 0 AND count(*) FILTER (is_integer) = n_rows THEN 'int64'
                WHEN count(*) FILTER (present AND NOT is_number) = 0 THEN 'float64'
                ELSE 'object' END AS dtype
    FROM (SELECT DISTINCT source_name, column_name FROM header_names)
    JOIN source_sizes USING (source_name)
    LEFT JOIN value_kinds USING (source_name, column_name)
    GROUP BY source_name, column_name, n_rows, n_columns
)
