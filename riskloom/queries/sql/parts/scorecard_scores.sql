terms AS (
    SELECT a.dataset,
           a.sk_id_curr,
           a.target,
           feature,
           weight,
           n.value IS NULL AS was_missing,
           coalesce(n.value, fill_value) AS filled
    FROM applicants a
    CROSS JOIN scorecard
    LEFT JOIN all_numbers n ON n.dataset = a.dataset AND n.sk_id_curr = a.sk_id_curr AND n.column_name = feature
),
scorecard_scores AS (
    SELECT *, $scored
    FROM (SELECT dataset, sk_id_curr, target, sum(weight * filled)::DOUBLE AS margin FROM terms GROUP BY ALL)
),
labelled AS (SELECT *, target = 1 AS defaulted FROM scorecard_scores WHERE dataset = 'train')
