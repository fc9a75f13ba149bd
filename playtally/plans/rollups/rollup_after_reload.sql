SELECT *, count(*) AS event_count
FROM (
    SELECT run_id, event_date, event_name FROM game_events WHERE run_id <> 'more_whales'
    UNION ALL
    SELECT 'more_whales', coalesce(event_timestamp::DATE, DATE '1970-01-01'), coalesce(event_name, '')
    FROM flat_events
)
GROUP BY ALL
