WITH cohorts AS (
    SELECT run_id, cohort_date, count(*) AS cohort_size, (run_end - cohort_date)::INT AS observed_days
    FROM dated GROUP BY ALL
),
curve AS (
    SELECT run_id, cohort_date, n, sum(if(age <= n, earned, 0)) AS earned
    FROM dated JOIN player_days USING (run_id, user_id), range(31) AS days(n)
    WHERE n <= run_end - cohort_date GROUP BY 1, 2, 3
)
SELECT cohorts.*, max(earned / cohort_size) FILTER (n = 30) AS ltv_d30,
    CASE WHEN observed_days >= 1 THEN regr_intercept(earned / cohort_size, ln(n + 1))
        + regr_slope(earned / cohort_size, ln(n + 1)) * ln(61) END AS ltv_d60_forecast
FROM cohorts LEFT JOIN curve USING (run_id, cohort_date) GROUP BY 1, 2, 3, 4
