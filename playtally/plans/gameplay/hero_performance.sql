WITH stage_events AS (
    SELECT *, if(json_type(p -> 'stage_id') = 'VARCHAR', p ->> 'stage_id', NULL) AS stage_id
    FROM unique_log WHERE event_name IN ('stage_start', 'stage_complete', 'stage_fail')
),
starts AS (
    SELECT run_id, user_id, event_id, if(json_type(p -> 'hero_ids') = 'ARRAY', p -> 'hero_ids', '[]') AS team,
        if(lead(stage_id) OVER in_session = stage_id, lead(event_name) OVER in_session, NULL) AS outcome
    FROM stage_events
    WINDOW in_session AS (PARTITION BY run_id, user_id, session_id ORDER BY event_timestamp, event_id)
    QUALIFY event_name = 'stage_start'
),
mentions AS (
    SELECT DISTINCT run_id, event_id, user_id, outcome, hero.value ->> '$' AS hero_id
    FROM starts, json_each(team) AS hero WHERE hero.type = 'VARCHAR'
    UNION ALL BY NAME
    SELECT run_id, event_name, gold_spent AS gold, p ->> 'hero_id' AS hero_id FROM unique_log
    WHERE event_name IN ('gacha_summon', 'hero_levelup') AND json_type(p -> 'hero_id') = 'VARCHAR'
)
SELECT run_id, hero_id, count(*) FILTER (event_name = 'gacha_summon') AS summons,
    count(*) FILTER (event_name = 'hero_levelup') AS levelups,
    coalesce(sum(gold) FILTER (event_name = 'hero_levelup'), 0)::BIGINT AS gold_spent,
    count(user_id) AS attempts, count(DISTINCT user_id) AS users,
    count(*) FILTER (outcome = 'stage_complete') AS wins, count(*) FILTER (outcome = 'stage_fail') AS losses,
    attempts / max(all_attempts) AS pick_rate, wins / nullif(wins + losses, 0) AS win_rate
FROM mentions LEFT JOIN (SELECT run_id, count(*) AS all_attempts FROM starts GROUP BY 1) USING (run_id)
WHERE hero_id <> '' GROUP BY 1, 2
