SELECT run_id, event_id,
    row_number() OVER (PARTITION BY run_id ORDER BY event_timestamp, event_id) AS position,
    event_name, event_timestamp, session_id, days_since_install, event_properties
FROM unique_log WHERE user_id = 'u_000005'
