SELECT run_id, vip_level, run_end AS snapshot_date, count(DISTINCT user_id) AS users
FROM game_events JOIN run_ends USING (run_id)
WHERE event_name = 'player_state_snapshot' AND event_date = run_end GROUP BY ALL
