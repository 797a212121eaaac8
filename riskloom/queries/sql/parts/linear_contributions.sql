$applicant_cells,
$scorecard_scores,
baselines AS (
    SELECT feature, weight, sum(filled)::DOUBLE / count(*) AS baseline
    FROM terms
    WHERE dataset = 'train'
    GROUP BY ALL
),
contributions AS (
    SELECT dataset,
           sk_id_curr,
           feature,
           was_missing,
           filled::DOUBLE AS feature_value,
           weight * (filled - baseline) AS contribution
    FROM terms
    LEFT JOIN baselines USING (feature, weight)
    WHERE dataset = 'test' AND feature <> 'intercept'
)
