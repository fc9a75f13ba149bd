WITH members AS (
    SELECT DISTINCT run_id, user_id, test_name, variant
    FROM game_events JOIN assignments USING (ab_tests)
)
SELECT run_id, test_name, variant, count(DISTINCT user_id) AS total_users,
    count(DISTINCT user_id) FILTER (is_purchase) AS paying_users,
    sum(dollars)::DOUBLE AS total_revenue,
    round(1000000 * paying_users / total_users) / 10000 AS conversion_pct,
    round(100 * sum(dollars) / nullif(paying_users, 0)) / 100 AS arppu,
    round(10000 * sum(dollars) / total_users) / 10000 AS iap_arpu,
    round(100 * count(*) FILTER (event_name = 'ad_completed') / total_users) / 100 AS avg_ad_views,
    round(200 * count(*) FILTER (event_name = 'ad_completed') / total_users) / 10000 AS est_ad_arpu,
    round(iap_arpu + est_ad_arpu, 4) AS total_arpu
FROM members JOIN log USING (run_id, user_id) GROUP BY 1, 2, 3
