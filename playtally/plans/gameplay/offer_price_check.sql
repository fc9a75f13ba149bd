SELECT run_id, event_id, user_id, coalesce(e.product_id, '') AS product_id,
    price::DOUBLE AS charged_usd, coalesce(v.price_usd, s.price_usd) AS expected_usd,
    CASE WHEN expected_usd IS NULL THEN 'unknown_product' WHEN price IS NULL THEN 'no_price'
        WHEN abs(price - expected_usd::DECIMAL(18, 6)) > 0.005 THEN 'wrong_price' END AS problem
FROM unique_log e
LEFT JOIN shop_products s ON s.product_id = coalesce(e.product_id, '')
LEFT JOIN ab_variants v ON v.test_name = 'starter_pack_price'
    AND v.variant = if(e.product_id = 'starter_pack', tests ->> 'starter_pack_price', NULL)
WHERE is_purchase AND problem IS NOT NULL
