SELECT run_id, user_id, count(*) FILTER (is_session) AS sessions,
    count(*) FILTER (event_name = 'stage_complete') AS stages,
    count(*) FILTER (event_name = 'gacha_summon') AS pulls,
    count(*) FILTER (event_name = 'ad_completed') AS ads,
    count(*) FILTER (is_purchase) AS purchases,
    count(DISTINCT age) FILTER (is_session) AS active_days
FROM unique_log GROUP BY ALL HAVING sessions > 0
