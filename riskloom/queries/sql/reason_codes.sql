WITH $linear_contributions
SELECT sk_id_curr,
       (row_number() OVER (PARTITION BY sk_id_curr ORDER BY contribution DESC, feature))::INT AS reason_rank,
       feature,
       contribution,
       was_missing,
       score,
       decision
FROM contributions
JOIN scorecard_scores USING (dataset, sk_id_curr)
WHERE contribution > 0
QUALIFY reason_rank <= 3
