WITH $applicant_cells,
$scorecard_scores,
points AS (
    SELECT DISTINCT score AS threshold,
           count(*) FILTER (defaulted) OVER falling AS tp,
           count(*) FILTER (NOT defaulted) OVER falling AS fp
    FROM labelled
    WINDOW falling AS (ORDER BY score DESC)
),
curve AS (
    SELECT *,
           tp / (tp + fp) AS precision,
           tp / nullif(max(tp) OVER (), 0) AS recall,
           fp / nullif(max(fp) OVER (), 0) AS false_positive_rate
    FROM points
)
SELECT * EXCLUDE (gain), sum(precision * gain) OVER () AS average_precision
FROM (SELECT *, recall - lag(recall, 1, 0) OVER (ORDER BY threshold DESC) AS gain FROM curve)
