-- Types the values of raw_cells, whose rows are identified by file_name and row_id.
parsed_cells AS (
    SELECT *,
           $is_missing AS missing,
           $is_number AS is_number,
           coalesce(try_cast(raw AS DECIMAL(38, 18)) % 1 = 0, true) AS is_whole,
           CASE WHEN data_type = 'BIGINT' AND is_number AND is_whole THEN try_cast(raw AS BIGINT)
                WHEN data_type = 'SMALLINT' AND is_number AND is_whole
                THEN try_cast(raw AS SMALLINT) END AS as_integer,
           CASE WHEN data_type LIKE 'DECIMAL%' AND is_number AND abs(try_cast(raw AS DECIMAL(38, 3))) < 100000000000
                THEN try_cast(raw AS DECIMAL(14, 3)) END AS as_decimal,
           CASE WHEN data_type = 'TIMESTAMP' AND regexp_full_match(raw, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                THEN try_strptime(raw, '%Y-%m-%d %H:%M:%S') END AS as_timestamp,
           CASE WHEN data_type <> 'VARCHAR' OR missing THEN NULL
                WHEN source_name NOT LIKE 'application%' THEN raw
                WHEN length(rtrim(raw, ' ')) <= 100 THEN left(raw, 100) END AS as_text
    FROM raw_cells
),
typed_cells AS (
    SELECT *,
           NOT missing
               AND as_integer IS NULL
               AND as_decimal IS NULL
               AND as_timestamp IS NULL
               AND as_text IS NULL AS unfit
    FROM parsed_cells
),
typed_rows AS (
    SELECT source_name,
           file_name,
           row_id,
           CASE WHEN bool_or(required AND missing) THEN 'missing_required'
                WHEN bool_or(unfit AND data_type <> 'VARCHAR') THEN 'bad_number'
                WHEN bool_or(unfit) THEN 'too_long' END AS reason,
           list(column_name ORDER BY ordinal) FILTER (unfit OR required AND missing) AS bad_columns,
           max(as_integer) FILTER (column_name = 'sk_id_curr') AS sk_id_curr,
           (max(as_integer) FILTER (column_name = 'target'))::SMALLINT AS target,
           list(as_text ORDER BY ordinal) FILTER (data_type = 'VARCHAR') AS text_values,
           list(as_integer ORDER BY ordinal) FILTER (
               data_type = 'BIGINT' AND column_name <> 'sk_id_curr'
           ) AS bigint_values,
           list(as_decimal ORDER BY ordinal) FILTER (data_type LIKE 'DECIMAL%') AS dec_values,
           max(as_timestamp) AS posted_at
    FROM typed_cells
    GROUP BY source_name, file_name, row_id
),
valid_rows AS (SELECT * FROM typed_rows WHERE reason IS NULL)
