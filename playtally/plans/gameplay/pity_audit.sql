WITH summons AS (
    SELECT *, hero_rarity IS NOT DISTINCT FROM 'legendary' AS legendary,
        row_number() OVER (
            PARTITION BY run_id, user_id ORDER BY event_timestamp, coalesce(summon_index, 0), event_id
        ) AS place
    FROM unique_log WHERE event_name = 'gacha_summon'
)
SELECT run_id, event_id, user_id,
    place - 1 - coalesce(max(place) FILTER (legendary) OVER earlier, 0) AS expected_before,
    if(legendary, 0, expected_before + 1) AS expected_after,
    (pity_counter_before = expected_before AND pity_counter_after = expected_after) IS TRUE
        AS counter_ok,
    (pity_triggered = (legendary AND expected_before >= 75)) IS TRUE AS trigger_ok,
    legendary OR expected_before < 89 AS guarantee_ok
FROM summons
WINDOW earlier AS (
    PARTITION BY run_id, user_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)
QUALIFY NOT (counter_ok AND trigger_ok AND guarantee_ok)
