SELECT run_id, event_date, event_name, platform, country, count(*) AS event_count,
    count(DISTINCT user_id) AS unique_users, count(DISTINCT session_id) AS unique_sessions
FROM game_events GROUP BY ALL
