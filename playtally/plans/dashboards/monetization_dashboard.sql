SELECT run_id, event_date, count(DISTINCT user_id) FILTER (is_session) AS dau,
    count(*) FILTER (is_purchase) AS transactions,
    count(DISTINCT user_id) FILTER (is_purchase) AS paying_users,
    sum(dollars)::DOUBLE AS revenue_usd,
    round(10000 * sum(dollars) / nullif(dau, 0)) / 10000 AS arpdau,
    revenue_usd / nullif(paying_users, 0) AS arppu
FROM log WHERE is_session OR is_purchase GROUP BY 1, 2
