-- The delivered lines as headers, records and the fields of well-formed records.
split_lines AS (
    SELECT *,
           regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') AS well_quoted,
           [
               CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"')
                    ELSE field END FOR field IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
           ] AS items
    FROM landing_lines
),
headers AS (
    SELECT file_name,
           source_name,
           line_no AS header_line_no,
           line_text AS header,
           [lower(item) FOR item IN items] AS names
    FROM split_lines
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY line_no) = 1
),
header_names AS (
    SELECT file_name, source_name, unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS ordinal
    FROM headers
),
records AS (
    SELECT file_name,
           source_name,
           line_no,
           line_text,
           names,
           items,
           row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS record_no,
           CASE WHEN line_text = header THEN 'repeated_header'
                WHEN NOT well_quoted THEN 'bad_quoting'
                WHEN len(items) < len(names) THEN 'too_few_fields'
                WHEN len(items) > len(names) THEN 'too_many_fields' END AS reason
    FROM split_lines
    JOIN headers USING (file_name, source_name)
    WHERE line_no > header_line_no AND line_text <> ''
),
fields AS (
    SELECT file_name, source_name, line_no, unnest(names) AS column_name, unnest(items) AS raw
    FROM records
    WHERE reason IS NULL
)
