SELECT run_id,
    count(DISTINCT user_id) FILTER (event_name = 'shop_view') AS shop_viewers,
    count(DISTINCT user_id) FILTER (event_name = 'iap_initiated') AS initiated,
    count(DISTINCT user_id) FILTER (event_name = 'iap_purchase') AS purchased,
    count(DISTINCT user_id) FILTER (event_name = 'iap_failed') AS failed,
    round(10000 * initiated / nullif(shop_viewers, 0)) / 100 AS shop_to_init_pct,
    round(10000 * purchased / nullif(initiated, 0)) / 100 AS init_to_purchase_pct,
    round(10000 * purchased / nullif(shop_viewers, 0)) / 100 AS shop_to_purchase_pct
FROM game_events GROUP BY 1
