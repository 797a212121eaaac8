WITH $typed_staged
SELECT row_id,
       raw AS raw_key,
       as_integer AS sk_id_curr,
       CASE WHEN missing THEN 'missing'
            WHEN unfit THEN 'unfit'
            WHEN as_integer IN (SELECT sk_id_curr FROM application_train) THEN 'stored'
            WHEN count(*) OVER (PARTITION BY as_integer) > 1 THEN 'repeated' END AS reason
FROM typed_cells
WHERE column_name = 'sk_id_curr'
QUALIFY reason IS NOT NULL
