WITH $applicant_cells,
$tree_scores,
explained AS (SELECT * FROM path_features WHERE dataset = 'test'),
$shapley_values
SELECT *,
       (
           SELECT sum(l.leaf_value * l.cover / root.cover)
           FROM leaves l
           JOIN nodes root USING (tree_id)
           WHERE node_no = 1
       ) AS base_value
FROM shapley_values
