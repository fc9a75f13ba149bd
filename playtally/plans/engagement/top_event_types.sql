SELECT run_id, event_name,
    row_number() OVER (PARTITION BY run_id ORDER BY count(*) DESC, event_name)::INT AS position,
    count(*) AS event_count
FROM game_events GROUP BY 1, 2 QUALIFY position <= 20
