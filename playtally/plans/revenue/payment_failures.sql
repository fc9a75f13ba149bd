WITH payments AS (
    SELECT run_id, user_id, event_name, coalesce(product_id, '') AS product_id,
        coalesce(fail_reason, '') AS fail_reason, coalesce(price, 0) AS at_stake,
        bool_or(is_purchase) OVER (PARTITION BY run_id, user_id, coalesce(product_id, '')) AS bought
    FROM unique_log
)
SELECT run_id, product_id, fail_reason, count(*) AS failures, sum(at_stake)::DOUBLE AS failed_usd,
    count(DISTINCT user_id) AS users, count(DISTINCT user_id) FILTER (NOT bought) AS never_bought
FROM payments WHERE event_name = 'iap_failed' GROUP BY ALL
