SELECT run_id, test_name, variant, count(DISTINCT user_id) AS users,
    count(DISTINCT user_id) FILTER (age >= 1) AS d1_users,
    count(DISTINCT user_id) FILTER (age >= 7) AS d7_users,
    round(10000 * d1_users / users) / 100 AS d1_retention,
    round(10000 * d7_users / users) / 100 AS d7_retention
FROM parsed JOIN assignments USING (ab_tests) WHERE is_session GROUP BY 1, 2, 3
