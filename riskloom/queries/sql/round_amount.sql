SELECT row_id, CASE WHEN $is_number THEN round_even(try_cast(raw AS DOUBLE) * 100, 0) / 100 END AS amt_income_total
FROM (SELECT row_id, amt_income_total AS raw FROM application_staged)
