WITH $applicant_cells,
ranked AS (
    SELECT *,
           count(value) OVER (PARTITION BY column_name) AS n,
           count(value) OVER ascending AS at_or_below,
           rank() OVER ascending - 1 AS below
    FROM numbers
    WINDOW ascending AS (PARTITION BY column_name ORDER BY value NULLS LAST)
),
bins AS (
    SELECT column_name,
           (CASE WHEN value IS NULL THEN 0 ELSE 1 + 5 * (at_or_below + below) // n END)::INT AS bin,
           count(*) FILTER (target = 1) AS n_defaults,
           count(*) FILTER (target <> 1) AS n_others,
           min(value)::DOUBLE AS min_value,
           max(value)::DOUBLE AS max_value
    FROM ranked
    GROUP BY ALL
),
shares AS (
    SELECT *,
           (n_defaults + 0.5) / sum(n_defaults + 0.5) OVER (PARTITION BY column_name) AS d,
           (n_others + 0.5) / sum(n_others + 0.5) OVER (PARTITION BY column_name) AS g
    FROM bins
)
SELECT * EXCLUDE (d, g),
       ln(g / d) AS woe,
       sum((g - d) * ln(g / d)) OVER (PARTITION BY column_name) AS information_value
FROM shares
