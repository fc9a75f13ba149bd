SELECT run_id, (year(event_date) * 100 + month(event_date))::INT AS event_month, count(*) AS events,
    count(DISTINCT user_id) AS users, min(event_date) AS first_date, max(event_date) AS last_date
FROM (
    SELECT run_id, user_id, event_date FROM game_events WHERE run_id <> 'more_whales'
    UNION ALL
    SELECT 'more_whales', coalesce(user_id, ''), coalesce(event_timestamp::DATE, '1970-01-01')
    FROM flat_events
)
GROUP BY ALL
