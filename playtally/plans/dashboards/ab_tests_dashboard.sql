SELECT run_id, test_name, variant, count(DISTINCT user_id) AS users,
    count(DISTINCT user_id) FILTER (is_purchase) AS payers,
    count(*) FILTER (is_purchase) AS purchases,
    round(10000 * count(DISTINCT user_id) FILTER (age >= 7) / users) / 100 AS d7_retention,
    round(10000 * payers / users) / 100 AS conversion_pct,
    sum(dollars)::DOUBLE AS revenue,
    round(100 * sum(dollars) / users) / 100 AS arpu,
    round(100 * sum(dollars) / nullif(payers, 0)) / 100 AS arppu,
    count(*) FILTER (event_name = 'gacha_summon') AS total_pulls,
    round(100 * total_pulls / users) / 100 AS pulls_per_user
FROM log JOIN assignments USING (ab_tests) GROUP BY 1, 2, 3
