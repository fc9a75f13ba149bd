WITH rebuilt AS (
    SELECT run_id, user_id, session_id, min(event_timestamp) AS started_at,
        max(event_timestamp) AS ended_at,
        (epoch_us(ended_at) - epoch_us(started_at)) // 1000000 AS duration_sec,
        count(*) FILTER (event_name <> 'session_end') AS events,
        count(*) FILTER (event_name = 'stage_start') AS stages,
        coalesce(sum(amount) FILTER (event_name = 'economy_sink' AND currency = 'gems'), 0)::BIGINT
            AS gems_spent,
        coalesce(sum(amount) FILTER (event_name = 'economy_sink' AND currency = 'gold'), 0)::BIGINT
            AS gold_spent,
        bool_or(is_session) AS has_start
    FROM unique_log WHERE session_id <> '' GROUP BY 1, 2, 3
),
last_ends AS (
    SELECT * FROM log WHERE event_name = 'session_end'
    QUALIFY row_number() OVER (
        PARTITION BY run_id, user_id, session_id ORDER BY event_timestamp DESC, event_id DESC
    ) = 1
)
SELECT r.*,
    CASE WHEN e.event_id IS NULL THEN 'no_end'
        WHEN session_duration_sec = duration_sec AND events_count = r.events
            AND stages_played = stages AND e.gems_spent = r.gems_spent
            AND e.gold_spent = r.gold_spent THEN 'ok'
        ELSE 'mismatch' END AS status
FROM rebuilt r LEFT JOIN last_ends e USING (run_id, user_id, session_id)
