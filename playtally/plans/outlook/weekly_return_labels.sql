SELECT run_id, user_id, d7 AS returned, right(user_id, 1) IN ('0', '5') AS held_out
FROM installed WHERE cohort_date + 7 <= run_end
