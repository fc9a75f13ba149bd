SELECT run_id, event_month, event_name, count(*) AS event_count,
    count(DISTINCT event_date) AS active_days,
    count(DISTINCT user_id) AS unique_users, count(DISTINCT session_id) AS unique_sessions
FROM parsed GROUP BY ALL
