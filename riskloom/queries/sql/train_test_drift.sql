WITH $applicant_cells,
ranked AS (
    SELECT *,
           count(value) FILTER (dataset = 'train') OVER (PARTITION BY column_name) AS n,
           count(value) FILTER (dataset = 'train') OVER (PARTITION BY column_name ORDER BY value) AS at_or_below,
           count(value) FILTER (dataset = 'train') OVER (PARTITION BY column_name, value) AS equal
    FROM all_numbers
),
binned AS (
    SELECT column_name,
           dataset,
           (
               CASE WHEN value IS NULL THEN NULL
                    WHEN n = 0 THEN 0
                    ELSE least(9, 5 * (2 * at_or_below - equal) // n) END
           )::VARCHAR AS bin
    FROM ranked
    UNION ALL SELECT column_name, dataset, value FROM all_texts
),
bins AS (
    SELECT column_name, count(*) FILTER (dataset = 'train') AS a, count(*) FILTER (dataset = 'test') AS b
    FROM binned
    GROUP BY column_name, bin
),
shares AS (
    SELECT *,
           (a + 0.5) / sum(a + 0.5) OVER (PARTITION BY column_name) AS p,
           (b + 0.5) / sum(b + 0.5) OVER (PARTITION BY column_name) AS q
    FROM bins
)
SELECT column_name,
       count(a) AS n_bins,
       coalesce(sum((p - q) * ln(p / q)), 0) AS psi,
       coalesce(sum(b) FILTER (a = 0), 0)::BIGINT AS n_unseen
FROM (SELECT unnest(string_split('$numeric_columns, $text_columns', ', ')) AS column_name)
LEFT JOIN shares USING (column_name)
GROUP BY column_name
