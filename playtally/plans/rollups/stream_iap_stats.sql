SELECT run_id, event_date, platform, country, count(*) AS attempts,
    count(DISTINCT user_id) AS attempting_users, count(*) FILTER (is_purchase) AS purchases,
    count(DISTINCT user_id) FILTER (is_purchase) AS paying_users,
    sum(dollars)::DOUBLE AS revenue_usd
FROM log WHERE event_name IN ('iap_initiated', 'iap_failed', 'iap_purchase') GROUP BY ALL
