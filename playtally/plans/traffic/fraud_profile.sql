SELECT run_id, installed.install_source, count(DISTINCT user_id) AS users,
    round(10000 * count(DISTINCT user_id) FILTER (age >= 1) / users) / 100 AS d1_ret,
    round(10000 * count(DISTINCT user_id) FILTER (age >= 7) / users) / 100 AS d7_ret,
    round(avg(coalesce(session_duration_sec, 0))) AS avg_session_sec
FROM log JOIN installed USING (run_id, user_id) WHERE event_name = 'session_end' GROUP BY 1, 2
