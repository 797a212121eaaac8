WITH $applicant_cells,
$scorecard_scores,
bands AS (
    SELECT band,
           count(*) AS n_applicants,
           count(*) FILTER (defaulted) AS n_defaults,
           min(score) AS min_score,
           max(score) AS max_score,
           avg(score) AS mean_score,
           n_defaults / n_applicants AS default_rate
    FROM (
        SELECT *, (1 + 10 * (rank() OVER (ORDER BY score DESC) - 1) // count(*) OVER ())::INT AS band
        FROM labelled
    )
    GROUP BY band
)
SELECT *, sum(n_defaults) OVER (ORDER BY band) / nullif(sum(n_defaults) OVER (), 0) AS captured_share
FROM bands
