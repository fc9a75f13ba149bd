WITH sessions AS (
    SELECT run_id, user_id, session_id, min(event_timestamp) FILTER (is_session) AS started_at,
        max(event_timestamp) FILTER (event_name = 'session_end') AS ended_at,
        first(time_since_last_session_sec ORDER BY event_timestamp, event_id) FILTER (is_session)
            AS logged_gap_sec
    FROM log WHERE session_id <> '' GROUP BY ALL HAVING bool_or(is_session)
)
SELECT run_id, user_id, session_id, row_number() OVER history AS session_index,
    trunc((epoch_us(started_at) - epoch_us(lag(ended_at) OVER history)) / 1e6)::BIGINT AS gap_sec,
    logged_gap_sec, gap_sec IS NOT DISTINCT FROM logged_gap_sec AS agrees
FROM sessions WINDOW history AS (PARTITION BY run_id, user_id ORDER BY started_at, session_id)
