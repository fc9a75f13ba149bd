SELECT run_id, count(*) AS events, count(DISTINCT user_id) AS users, count(*) AS rollup_events
FROM game_events WHERE run_id NOT IN ('cheap_traffic', 'never_loaded') GROUP BY ALL
