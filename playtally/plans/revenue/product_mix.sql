SELECT run_id, coalesce(product_id, '') AS product_id, coalesce(product_name, '') AS product_name,
    count(*) AS purchases, count(DISTINCT user_id) AS unique_buyers,
    sum(dollars)::DOUBLE AS revenue_usd, round(100 * sum(dollars) / purchases) / 100 AS avg_price
FROM log WHERE is_purchase GROUP BY 1, 2, 3
