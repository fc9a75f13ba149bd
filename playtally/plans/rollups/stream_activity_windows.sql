WITH marked AS (
    SELECT run_id, user_id, event_timestamp, is_session,
        (event_timestamp <= lag(event_timestamp) OVER history + INTERVAL 30 MINUTE) IS NOT TRUE AS opens
    FROM parsed WINDOW history AS (PARTITION BY run_id, user_id ORDER BY event_timestamp)
)
SELECT run_id, user_id, min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at,
    count(*) AS events, count(*) FILTER (is_session) AS session_starts
FROM (
    SELECT *, sum(opens::INT) OVER (PARTITION BY run_id, user_id ORDER BY event_timestamp) AS stretch
    FROM marked
)
GROUP BY run_id, user_id, stretch
