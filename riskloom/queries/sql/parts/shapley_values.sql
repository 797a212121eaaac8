-- Shapley values of the applicants in explained, by listing every subset of the features on each leaf's path.
players AS (
    SELECT *, count(*) OVER path AS n_players, 1 << (row_number() OVER (path ORDER BY feature) - 1) AS player_bit
    FROM explained
    WINDOW path AS (PARTITION BY sk_id_curr, tree_id, leaf_no)
),
coalitions AS (
    SELECT sk_id_curr,
           feature,
           n_players::INT AS n,
           bit_count(subset)::INT AS size,
           subset & player_bit > 0 AS is_member,
           leaf_value * product(
               CASE WHEN subset & player_bit > 0 THEN passes::INT ELSE cover_share END
           ) OVER (PARTITION BY sk_id_curr, tree_id, leaf_no, subset) AS worth
    FROM (SELECT *, unnest(range(1 << n_players)) AS subset FROM players)
    JOIN leaves USING (tree_id, leaf_no)
),
shapley_values AS (
    SELECT sk_id_curr,
           feature,
           sum(
               CASE WHEN is_member THEN factorial(size - 1) * factorial(n - size)
                    ELSE -factorial(size) * factorial(n - size - 1) END * worth / factorial(n)
           ) AS contribution
    FROM coalitions
    GROUP BY ALL
)
