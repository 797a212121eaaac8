-- The rank-sum form of the AUC, with tied values given their mean rank.
WITH $applicant_cells,
ranked AS (
    SELECT *, (rank() OVER ascending + count(*) OVER ascending) / 2 AS mean_rank
    FROM numbers
    WHERE value IS NOT NULL
    WINDOW ascending AS (PARTITION BY column_name ORDER BY value)
)
SELECT column_name,
       count(*) FILTER (target = 1) AS n_defaults,
       count(*) FILTER (target <> 1) AS n_others,
       (sum(mean_rank) FILTER (target = 1) - n_defaults * (n_defaults + 1) / 2)
           / nullif(n_defaults * n_others, 0) AS auc
FROM numeric_names
LEFT JOIN ranked USING (column_name)
GROUP BY column_name
