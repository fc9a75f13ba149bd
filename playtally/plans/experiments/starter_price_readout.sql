WITH purchases AS (
    SELECT run_id, user_id, dollars, product_id = 'starter_pack' AS is_starter,
        event_timestamp > min(event_timestamp) FILTER (product_id = 'starter_pack')
            OVER (PARTITION BY run_id, user_id) AS is_later
    FROM unique_log WHERE is_purchase
)
SELECT run_id, variant, price_usd AS offered_price, count(DISTINCT user_id) AS users,
    count(DISTINCT user_id) FILTER (is_starter) AS starter_buyers,
    count(DISTINCT user_id) FILTER (is_later) AS repeat_buyers,
    starter_buyers / users AS starter_conversion,
    sum(if(is_starter, dollars, 0)) / users AS starter_revenue_per_user,
    coalesce(sum(dollars), 0) / users AS revenue_per_user
FROM grouped LEFT JOIN ab_variants USING (test_name, variant)
LEFT JOIN purchases USING (run_id, user_id)
WHERE test_name = 'starter_pack_price' GROUP BY 1, 2, 3
