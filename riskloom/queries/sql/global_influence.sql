WITH $applicant_cells,
$tree_scores,
explained AS (SELECT * FROM path_features WHERE dataset = 'train'),
$shapley_values
SELECT *,
       mean_abs_contribution / nullif(sum(mean_abs_contribution) OVER (), 0) AS influence_share,
       (row_number() OVER (ORDER BY mean_abs_contribution DESC, feature))::INT AS influence_rank
FROM (SELECT feature, avg(abs(contribution)) AS mean_abs_contribution FROM shapley_values GROUP BY feature)
