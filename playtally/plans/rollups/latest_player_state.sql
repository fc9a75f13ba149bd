SELECT run_id, user_id, event_id, event_timestamp, player_level, vip_level,
    gold_balance, gems_balance, team_power, arena_rating, guild_id,
    try_cast(regexp_extract(p ->> '$.heroes_by_rarity.legendary', '^-?\d+$') AS BIGINT)
        AS legendary_heroes
FROM log WHERE event_name = 'player_state_snapshot'
QUALIFY row_number() OVER (PARTITION BY run_id, user_id ORDER BY event_timestamp DESC, event_id DESC) = 1
