WITH actions AS (
    SELECT run_id, guild_id, event_date, event_name, user_id, damage_dealt FROM unique_log
    WHERE event_name IN ('guild_join', 'guild_leave', 'guild_boss_attack') AND guild_id <> ''
)
SELECT d.*, (
    SELECT count(DISTINCT user_id) FROM actions a
    WHERE event_name = 'guild_join' AND a.run_id = d.run_id AND a.guild_id = d.guild_id
        AND a.event_date <= d.event_date
) AS members_ever
FROM (
    SELECT run_id, guild_id, event_date, count(*) FILTER (event_name = 'guild_join') AS joins,
        count(*) FILTER (event_name = 'guild_leave') AS leaves,
        count(*) FILTER (event_name = 'guild_boss_attack') AS attacks,
        count(DISTINCT user_id) FILTER (event_name = 'guild_boss_attack') AS attackers,
        coalesce(sum(damage_dealt) FILTER (event_name = 'guild_boss_attack'), 0)::BIGINT AS damage
    FROM actions GROUP BY 1, 2, 3
) d
