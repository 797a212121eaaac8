WITH $applicant_cells,
$scorecard_scores,
$tree_scores
SELECT l.decision AS scorecard_decision,
       t.decision AS trees_decision,
       count(*) AS n_applicants,
       count(*) FILTER (defaulted) AS n_defaults,
       avg(defaulted::INT) AS default_rate,
       coalesce(sum(amt_credit), 0)::DECIMAL(24, 3) AS total_credit,
       coalesce(sum(amt_credit) FILTER (defaulted), 0)::DECIMAL(24, 3) AS defaulted_credit
FROM labelled l
JOIN tree_scores t USING (dataset, sk_id_curr)
JOIN application_train USING (sk_id_curr)
GROUP BY ALL
