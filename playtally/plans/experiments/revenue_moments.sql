WITH earnings AS (
    SELECT run_id, user_id, count(*) FILTER (event_name = 'ad_completed') AS views, sum(dollars) AS spend
    FROM log GROUP BY ALL
)
SELECT run_id, test_name, variant, count(*) AS users, metric, avg(x) AS mean, var_pop(x) AS variance
FROM (
    SELECT *, unnest(['ad_views', 'iap_revenue', 'total_revenue']) AS metric,
        unnest([views::DOUBLE, spend::DOUBLE, (spend + 0.02 * views)::DOUBLE]) AS x
    FROM grouped JOIN earnings USING (run_id, user_id)
)
GROUP BY ALL
