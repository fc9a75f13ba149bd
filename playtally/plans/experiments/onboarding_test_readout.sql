SELECT run_id, variant, count(DISTINCT user_id) AS users,
    count(DISTINCT user_id) FILTER (event_name = 'tutorial_complete') AS completers,
    completers / users AS completion_rate,
    avg(total_duration_sec) FILTER (event_name = 'tutorial_complete') AS avg_tutorial_sec,
    avg(steps_skipped) FILTER (event_name = 'tutorial_complete') AS avg_steps_skipped,
    count(*) FILTER (is_session AND age = 1) / users AS day1_sessions_per_user
FROM grouped JOIN unique_log USING (run_id, user_id)
WHERE test_name = 'onboarding_length' GROUP BY 1, 2
