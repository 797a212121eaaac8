WITH $applicant_cells,
$scorecard_scores,
$tree_scores,
scores AS (
    SELECT 'scorecard' AS model, score, dataset = 'train' AS is_train FROM scorecard_scores
    UNION ALL SELECT 'model_trees', score, dataset = 'train' FROM tree_scores
),
ranked AS (
    SELECT *,
           count(*) FILTER (is_train) OVER everybody AS n,
           count(*) FILTER (is_train) OVER rising AS n_up_to,
           n_up_to - count(*) FILTER (is_train) OVER (PARTITION BY model, score) AS n_below,
           count(*) FILTER (NOT is_train) OVER rising
               / nullif(count(*) FILTER (NOT is_train) OVER everybody, 0) AS test_share_up_to
    FROM scores
    WINDOW everybody AS (PARTITION BY model), rising AS (everybody ORDER BY score)
),
bins AS (
    SELECT model,
           least(9, 5 * (n_up_to + n_below) // greatest(n, 1))::INT AS bin,
           count(*) FILTER (is_train) AS n_train,
           count(*) FILTER (NOT is_train) AS n_test,
           max(abs(n_up_to / nullif(n, 0) - test_share_up_to)) AS gap
    FROM ranked
    GROUP BY ALL
),
shares AS (
    SELECT *,
           (n_train + 0.5::DOUBLE) / sum(n_train + 0.5::DOUBLE) OVER (PARTITION BY model) AS train_share,
           (n_test + 0.5::DOUBLE) / sum(n_test + 0.5::DOUBLE) OVER (PARTITION BY model) AS test_share
    FROM bins
)
SELECT * EXCLUDE (gap),
       sum((train_share - test_share) * ln(train_share / test_share)) OVER (PARTITION BY model) AS psi,
       max(gap) OVER (PARTITION BY model) AS ks
FROM shares
