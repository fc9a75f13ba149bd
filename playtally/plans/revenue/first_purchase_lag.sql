SELECT run_id, days_to_first_purchase, count(*) AS users
FROM (
    SELECT run_id, user_id, min(age) AS days_to_first_purchase
    FROM parsed WHERE is_purchase GROUP BY ALL
)
GROUP BY ALL
