WITH $typed_staged,
arrivals AS (
    SELECT batch_no, extracted_at, v.sk_id_curr
    FROM application_staged
    LEFT JOIN valid_rows v USING (row_id)
),
marked AS (
    SELECT *,
           batch_no = min(batch_no) OVER (PARTITION BY sk_id_curr) AS is_first,
           max(extracted_at) OVER (
               ORDER BY batch_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) AS newest_before
    FROM arrivals
)
SELECT batch_no,
       count(*) AS n_rows,
       (sum(count(*)) OVER (ORDER BY batch_no))::BIGINT AS n_rows_so_far,
       count(sk_id_curr) AS n_valid,
       count(DISTINCT sk_id_curr) FILTER (is_first) AS n_new_keys,
       count(*) FILTER (extracted_at < newest_before) AS n_late
FROM marked
GROUP BY batch_no
