WITH RECURSIVE steps(step_order, event_name) AS (
    VALUES (1, 'session_start'), (2, 'tutorial_complete'), (3, 'gacha_summon'), (4, 'iap_purchase')
),
reached AS (
    SELECT run_id, user_id, 1 AS step_order, min(event_timestamp) AS moment, NULL::DOUBLE AS waited
    FROM log WHERE is_install GROUP BY 1, 2
    UNION ALL
    SELECT r.run_id, r.user_id, s.step_order, min(event_timestamp),
        min(epoch_us(event_timestamp) - epoch_us(moment)) / 1e6
    FROM reached r JOIN steps s ON s.step_order = r.step_order + 1
    JOIN game_events USING (run_id, user_id, event_name)
    WHERE event_timestamp >= moment GROUP BY 1, 2, 3
)
SELECT run_id, step_order, event_name, count(user_id) AS users, avg(waited) AS avg_seconds
FROM (SELECT * FROM run_ends, steps) LEFT JOIN reached USING (run_id, step_order) GROUP BY ALL
