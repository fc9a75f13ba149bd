SELECT run_id, event_date, count(DISTINCT user_id) FILTER (is_session) AS dau,
    count(*) FILTER (is_session) AS sessions,
    round(100 * sessions / nullif(dau, 0)) / 100 AS sessions_per_user,
    round(100 * sum(coalesce(session_duration_sec, 0)) FILTER (NOT is_session)
        / sum(60) FILTER (NOT is_session)) / 100 AS avg_session_min
FROM log WHERE event_name IN ('session_start', 'session_end') GROUP BY 1, 2
