SELECT *,
    sum(total_revenue) OVER (PARTITION BY run_id ORDER BY event_date RANGE INTERVAL 6 DAY PRECEDING)
        AS revenue_7d
FROM (
    SELECT run_id, event_date, sum(dollars)::DOUBLE AS iap_revenue,
        count(*) FILTER (NOT is_purchase) AS ad_views, (ad_views * 0.02)::DOUBLE AS ad_revenue,
        iap_revenue + ad_revenue AS total_revenue, ad_revenue / nullif(total_revenue, 0) AS ad_share
    FROM log WHERE event_name IN ('iap_purchase', 'ad_completed') GROUP BY 1, 2
)
