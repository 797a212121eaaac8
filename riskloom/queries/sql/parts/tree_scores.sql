-- Every split on the way to each leaf, and whether each applicant would take that turn.
nodes AS (SELECT tree_id, unnest(nodes, max_depth := 2) FROM model_trees),
turns AS (
    SELECT leaf.tree_id,
           leaf.node_no AS leaf_no,
           split.node_no,
           split.feature,
           child.node_no % 2 = 0 AS is_left,
           child.cover / split.cover AS cover_share
    FROM nodes leaf
    JOIN nodes child ON child.tree_id = leaf.tree_id AND starts_with(bin(leaf.node_no), bin(child.node_no))
    JOIN nodes split ON split.tree_id = leaf.tree_id AND split.node_no = child.node_no // 2
    WHERE leaf.feature IS NULL
),
routes AS (
    SELECT dataset, sk_id_curr, tree_id, node_no, coalesce(value <= threshold, missing_left) AS goes_left
    FROM nodes
    JOIN all_numbers ON column_name = feature
    UNION ALL
    SELECT dataset, sk_id_curr, tree_id, node_no, coalesce(list_contains(categories, value), missing_left)
    FROM nodes
    JOIN all_texts ON column_name = feature
),
path_features AS (
    SELECT dataset,
           sk_id_curr,
           tree_id,
           leaf_no,
           feature,
           bool_and(goes_left = is_left) AS passes,
           product(cover_share) AS cover_share
    FROM turns
    JOIN routes USING (tree_id, node_no)
    GROUP BY ALL
),
leaves AS (SELECT tree_id, node_no AS leaf_no, leaf_value, cover FROM nodes WHERE feature IS NULL),
tree_scores AS (
    SELECT *, $scored
    FROM (
        SELECT dataset, sk_id_curr, target, sum(leaf_value)::DECIMAL(22, 9) AS margin
        FROM applicants
        CROSS JOIN leaves
        ANTI JOIN (SELECT * FROM path_features WHERE NOT passes) USING (dataset, sk_id_curr, tree_id, leaf_no)
        GROUP BY ALL
    )
)
