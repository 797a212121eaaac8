WITH $applicant_cells
SELECT column_name,
       value AS category,
       count(*) AS n_applicants,
       count(*) FILTER (target = 1) AS n_defaults,
       n_defaults / n_applicants AS default_rate,
       default_rate / (SELECT nullif(avg((target = 1)::INT), 0) FROM application_train) AS lift
FROM all_texts
WHERE dataset = 'train'
GROUP BY column_name, value
