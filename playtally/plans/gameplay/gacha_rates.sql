WITH summons AS (
    SELECT run_id, hero_rarity, pity_counter_before AS k,
        CASE WHEN k < 75 THEN 0.02 WHEN k < 89 THEN 0.02 + 0.05 * (k - 74) ELSE 1 END AS chance,
        unnest([CASE WHEN k < 75 THEN 'base' WHEN k < 89 THEN 'soft' ELSE 'hard' END, 'all']) AS band
    FROM unique_log WHERE event_name = 'gacha_summon' AND pity_counter_before IS NOT NULL
        AND hero_rarity IN ('common', 'rare', 'epic', 'legendary')
),
rarities(rarity, weight) AS (VALUES ('common', 60), ('rare', 30), ('epic', 8), ('legendary', NULL))
SELECT *,
    sum((pulls - expected_pulls) ** 2 / nullif(expected_pulls, 0)) OVER (PARTITION BY run_id, band)
        AS chi_square
FROM (
    SELECT run_id, band, rarity, count(*) FILTER (hero_rarity = rarity) AS pulls,
        pulls / count(*) AS share, sum(coalesce((1 - chance) * weight / 98, chance)) AS expected_pulls
    FROM summons, rarities GROUP BY 1, 2, 3
)
