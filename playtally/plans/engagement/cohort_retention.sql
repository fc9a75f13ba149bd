SELECT run_id, cohort_date, count(DISTINCT user_id) AS d0_users,
    count(DISTINCT user_id) FILTER (age >= 1) AS d1_users,
    count(DISTINCT user_id) FILTER (age >= 7) AS d7_users,
    count(DISTINCT user_id) FILTER (age >= 14) AS d14_users,
    count(DISTINCT user_id) FILTER (age >= 30) AS d30_users,
    round(10000 * d1_users / d0_users) / 100 AS d1_retention,
    round(10000 * d7_users / d0_users) / 100 AS d7_retention,
    round(10000 * d14_users / d0_users) / 100 AS d14_retention,
    round(10000 * d30_users / d0_users) / 100 AS d30_retention,
    d0_users > 100 AS charted
FROM parsed WHERE is_session GROUP BY 1, 2
