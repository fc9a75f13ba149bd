SELECT run_id, cohort_date, count(DISTINCT user_id) AS total_users,
    count(DISTINCT user_id) FILTER (is_purchase) AS paying_users,
    count(DISTINCT user_id) FILTER (is_purchase AND is_first_purchase) AS first_buyers,
    round(10000 * paying_users / total_users) / 100 AS conversion_pct,
    round(10000 * first_buyers / total_users) / 100 AS first_purchase_pct
FROM log GROUP BY 1, 2
