SELECT run_id, cohort_date, cohort_size, round(10000 * back / cohort_size) / 100 AS d1_retention,
    if(cohort_size > 500 AND 100 * back < 15 * cohort_size, 'ANOMALY', 'OK') AS status
FROM (
    SELECT run_id, cohort_date, count(DISTINCT user_id) AS cohort_size,
        count(DISTINCT user_id) FILTER (age >= 1) AS back
    FROM parsed WHERE is_session GROUP BY ALL
)
