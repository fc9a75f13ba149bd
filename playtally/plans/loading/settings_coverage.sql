WITH used(kind, name) AS (
    SELECT 'variant', test_name || '/' || variant FROM game_events JOIN assignments USING (ab_tests)
    UNION ALL SELECT 'source', install_source FROM log WHERE is_session
    UNION ALL SELECT 'banner', banner_id FROM log WHERE event_name = 'gacha_summon'
    UNION ALL SELECT 'product', product_id FROM log WHERE is_purchase
),
listed(kind, name) AS (
    SELECT 'variant', test_name || '/' || variant FROM ab_variants
    UNION SELECT 'source', install_source FROM channel_costs
    UNION SELECT 'banner', promo_id FROM promo_calendar WHERE promo_type IN ('standard', 'limited')
    UNION SELECT 'product', product_id FROM shop_products
)
SELECT kind, name, 'unlisted' AS problem, count(*) AS events
FROM used ANTI JOIN listed USING (kind, name) WHERE name IS NOT NULL GROUP BY ALL
UNION ALL
SELECT kind, name, 'unused', 0 FROM listed ANTI JOIN used USING (kind, name)
