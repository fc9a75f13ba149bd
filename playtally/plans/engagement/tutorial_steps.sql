SELECT run_id, coalesce(step_number, 0) AS step_number, coalesce(step_name, '') AS step_name,
    count(DISTINCT user_id) AS users, count(*) FILTER (is_skipped) AS skipped
FROM log WHERE event_name = 'tutorial_step' GROUP BY 1, 2, 3
