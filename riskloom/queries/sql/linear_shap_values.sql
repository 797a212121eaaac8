WITH $linear_contributions
SELECT sk_id_curr,
       feature,
       feature_value,
       contribution,
       (SELECT sum(weight * baseline) FROM baselines) AS base_value
FROM contributions
