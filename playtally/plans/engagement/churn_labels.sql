SELECT run_id, user_id, max(event_date) AS last_session_date,
    count(DISTINCT event_date) AS active_days,
    (max(run_end) - last_session_date)::INT AS idle_days, idle_days > 14 AS churned
FROM parsed JOIN run_ends USING (run_id) WHERE is_session GROUP BY 1, 2
