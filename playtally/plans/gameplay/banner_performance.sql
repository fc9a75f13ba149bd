SELECT run_id, coalesce(banner_id, '') AS banner_id, promo_type, count(*) FILTER (active) AS pulls,
    count(DISTINCT user_id) FILTER (active) AS users,
    count(*) FILTER (active AND hero_rarity = 'legendary') AS legendaries,
    sum(if(active AND summon_cost_currency = 'gems', charge, 0))::BIGINT AS gems_spent,
    sum(if(active AND summon_cost_currency = 'summon_tickets', charge, 0))::BIGINT AS tickets_spent,
    count(*) - pulls AS inactive_pulls
FROM (
    SELECT *, coalesce(summon_cost_amount, 0) AS charge,
        promo_type = 'standard' OR event_date BETWEEN start_date AND end_date AS active
    FROM unique_log LEFT JOIN promo_calendar ON promo_id = coalesce(banner_id, '')
    WHERE event_name = 'gacha_summon'
)
GROUP BY 1, 2, 3
