SELECT run_id, user_id, test_name, list_sort(list(DISTINCT variant)) AS variants,
    count(*) AS events, count(*) FILTER (age < min_days) AS early_events
FROM unique_log JOIN assignments USING (ab_tests)
LEFT JOIN (SELECT test_name, max(min_days) AS min_days FROM ab_variants GROUP BY 1) USING (test_name)
GROUP BY 1, 2, 3 HAVING count(DISTINCT variant) > 1 OR early_events > 0
