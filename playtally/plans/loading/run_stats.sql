SELECT run_id, count(*) AS events, count(DISTINCT user_id) AS users FROM game_events GROUP BY ALL
