-- The numbers and the texts of all applicants, one row per value.
applicants AS (
    SELECT 'train' AS dataset, * FROM application_train
    UNION ALL BY NAME SELECT 'test' AS dataset, * FROM application_test
),
all_numbers AS (
    SELECT dataset, sk_id_curr, target, column_name, value::DECIMAL(22, 3) AS value
    FROM applicants
    UNPIVOT INCLUDE NULLS (value FOR column_name IN ($numeric_columns))
),
all_texts AS (
    SELECT dataset, sk_id_curr, target, column_name, value
    FROM applicants
    UNPIVOT INCLUDE NULLS (value FOR column_name IN ($text_columns))
),
numbers AS (SELECT * FROM all_numbers WHERE dataset = 'train'),
numeric_names AS (SELECT unnest(string_split('$numeric_columns', ', ')) AS column_name)
