WITH $typed_staged,
stored AS (
    SELECT 'moved' AS phase, sk_id_curr
    FROM application_train
    WHERE coalesce(list_max([length(rtrim(value, ' ')) FOR value IN [$text_columns]]), 0) <= 100
),
outcomes AS (
    SELECT phase,
           row_id,
           sk_id_curr,
           CASE WHEN reason IS NOT NULL THEN reason
                WHEN stored.sk_id_curr IS NOT NULL THEN 'key_taken'
                WHEN row_id > min(row_id) OVER (PARTITION BY phase, sk_id_curr, reason) THEN 'key_taken'
                ELSE 'inserted' END AS outcome
    FROM (FROM typed_rows, (VALUES ('moved'), ('emptied')) phases(phase))
    LEFT JOIN stored USING (phase, sk_id_curr)
)
SELECT *,
       count(*) FILTER (outcome = 'inserted') OVER (PARTITION BY phase)
           + if(phase = 'moved', (SELECT count(*) FROM stored), 0) AS n_stored
FROM outcomes
