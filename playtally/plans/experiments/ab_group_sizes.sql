SELECT run_id, test_name, variant, count(*) AS users,
    count(*) / sum(count(*)) OVER (PARTITION BY run_id, test_name) AS share
FROM (
    SELECT run_id, ab_tests FROM log WHERE is_install
    QUALIFY row_number() OVER (PARTITION BY run_id, user_id ORDER BY event_timestamp, event_id) = 1
)
JOIN assignments USING (ab_tests) GROUP BY 1, 2, 3
