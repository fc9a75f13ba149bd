WITH favourites AS (
    SELECT run_id, user_id, coalesce(product_id, '') AS top_product
    FROM log WHERE is_purchase GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY run_id, user_id ORDER BY sum(dollars) DESC, top_product) = 1
)
SELECT run_id, user_id,
    row_number() OVER (PARTITION BY run_id ORDER BY sum(dollars) DESC, user_id) AS spend_rank,
    sum(dollars)::DOUBLE AS spend, count(*) AS purchases, count(DISTINCT event_date) AS purchase_days,
    min(age) AS first_day, max(age) AS last_day, top_product
FROM log JOIN favourites USING (run_id, user_id) WHERE is_purchase
GROUP BY run_id, user_id, top_product
QUALIFY spend_rank <= ceil(count(*) OVER (PARTITION BY run_id) / 10)
