WITH members AS (
    SELECT DISTINCT run_id, user_id, variant FROM parsed JOIN assignments USING (ab_tests)
    WHERE age >= 30 AND test_name = 'late_game_offer'
)
SELECT run_id, variant, count(DISTINCT user_id) AS users,
    count(DISTINCT user_id) FILTER (is_purchase) AS d30_payers,
    count(DISTINCT user_id) FILTER (is_session AND age >= 60) AS d60_users,
    round(10000 * d30_payers / users) / 100 AS d30_conversion,
    sum(dollars) / users AS revenue_per_user
FROM members JOIN log USING (run_id, user_id) WHERE age >= 30 GROUP BY 1, 2
