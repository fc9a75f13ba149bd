SELECT run_id, cohort_date, age AS day_n, count(DISTINCT user_id) AS users
FROM parsed WHERE is_session AND age BETWEEN 0 AND 30 GROUP BY ALL
