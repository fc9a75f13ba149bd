WITH level_ups AS (
    SELECT * FROM log WHERE event_name = 'player_levelup' AND new_level IS NOT NULL
),
arrivals AS (
    SELECT run_id, user_id, new_level, age, epoch_us(event_timestamp) AS moment FROM level_ups
    QUALIFY row_number() OVER (
        PARTITION BY run_id, user_id, new_level ORDER BY event_timestamp, event_id
    ) = 1
),
unlocks AS (
    SELECT run_id, new_level, list_sort(list(DISTINCT feature ->> '$')) AS features
    FROM (SELECT run_id, new_level, unnest(p -> '$.unlocked_features[*]') AS feature FROM level_ups)
    WHERE json_type(feature) = 'VARCHAR' GROUP BY 1, 2
)
SELECT a.run_id, a.new_level, count(*) AS users, avg(a.age) AS avg_days,
    avg(a.moment - b.moment) / 3600e6 AS avg_hours_from_previous,
    coalesce(any_value(features), []) AS unlocked_features
FROM arrivals a LEFT JOIN unlocks USING (run_id, new_level)
LEFT JOIN arrivals b ON b.run_id = a.run_id AND b.user_id = a.user_id AND b.new_level = a.new_level - 1
GROUP BY 1, 2
