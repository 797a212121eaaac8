WITH $applicant_cells,
$scorecard_scores,
counts AS (
    SELECT threshold,
           count(*) FILTER (score >= threshold AND defaulted) AS tp,
           count(*) FILTER (score >= threshold AND NOT defaulted) AS fp,
           count(*) FILTER (score < threshold AND NOT defaulted) AS tn,
           count(*) FILTER (score < threshold AND defaulted) AS fn
    FROM (SELECT (range * 0.01)::DECIMAL(3, 2) AS threshold FROM range(101))
    LEFT JOIN labelled ON true
    GROUP BY threshold
)
SELECT *, fp + 5 * fn AS cost, row_number() OVER (ORDER BY fp + 5 * fn, threshold DESC) = 1 AS is_best
FROM counts
