WITH $applicant_cells,
$scorecard_scores,
ranked AS (
    SELECT column_name,
           value AS segment,
           defaulted,
           (decision = 'refuse')::INT AS refused,
           (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank
    FROM labelled
    JOIN all_texts USING (dataset, sk_id_curr)
    WHERE column_name IN ('code_gender', 'name_contract_type', 'name_education_type', 'name_family_status')
    WINDOW rising AS (PARTITION BY column_name, value ORDER BY score)
)
SELECT column_name,
       segment,
       count(*) AS n_applicants,
       avg(refused) AS refusal_rate,
       avg(refused) FILTER (NOT defaulted) AS false_positive_rate,
       avg(1 - refused) FILTER (defaulted) AS false_negative_rate,
       (avg(mean_rank) FILTER (defaulted) - (count(*) FILTER (defaulted) + 1) / 2)
           / nullif(count(*) FILTER (NOT defaulted), 0) AS auc
FROM ranked
GROUP BY column_name, segment
