SELECT run_id, user_id, days_since_install, count(*) AS ads,
    list(event_timestamp ORDER BY event_timestamp)[6] AS first_excess_at,
    list_sum(list(coalesce(reward_amount, 0) ORDER BY event_timestamp, event_id)[6:])::BIGINT
        AS excess_reward
FROM unique_log WHERE event_name = 'ad_completed' GROUP BY 1, 2, 3 HAVING count(*) > 5
