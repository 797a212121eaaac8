WITH $applicant_cells,
$scorecard_scores,
$tree_scores,
scores AS (
    SELECT 'scorecard' AS model, score, defaulted FROM labelled
    UNION ALL SELECT 'model_trees', score, target = 1 FROM tree_scores WHERE dataset = 'train'
),
ranked AS (
    SELECT *,
           (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank,
           sum(defaulted::INT) OVER falling / nullif(sum(defaulted::INT) OVER everybody, 0) AS default_share,
           sum(1 - defaulted::INT) OVER falling / nullif(sum(1 - defaulted::INT) OVER everybody, 0) AS other_share
    FROM scores
    WINDOW everybody AS (PARTITION BY model),
           rising AS (everybody ORDER BY score),
           falling AS (everybody ORDER BY score DESC)
)
SELECT model,
       count(*) FILTER (defaulted) AS n_defaults,
       count(*) FILTER (NOT defaulted) AS n_others,
       (sum(mean_rank) FILTER (defaulted) - n_defaults * (n_defaults + 1) / 2)
           / nullif(n_defaults * n_others, 0) AS auc,
       max(abs(default_share - other_share)) AS ks
FROM (VALUES ('scorecard'), ('model_trees')) models(model)
LEFT JOIN ranked USING (model)
GROUP BY model
