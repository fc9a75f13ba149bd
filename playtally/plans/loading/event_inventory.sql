SELECT event_name, event_name IN (SELECT event_name FROM payload_fields) AS listed,
    count(event_id) AS events, count(DISTINCT (run_id, user_id)) FILTER (event_id IS NOT NULL) AS players,
    min(event_date) AS first_date, max(event_date) AS last_date
FROM (SELECT event_name FROM game_events UNION SELECT event_name FROM payload_fields)
LEFT JOIN game_events USING (event_name)
GROUP BY 1
