SELECT run_id, cohort_date, platform, count(*) AS sessions, count(DISTINCT user_id) AS users_d0,
    count(DISTINCT user_id) FILTER (age >= 1) AS users_d1,
    count(DISTINCT user_id) FILTER (age >= 7) AS users_d7,
    count(DISTINCT user_id) FILTER (age >= 30) AS users_d30
FROM parsed WHERE is_session GROUP BY ALL
