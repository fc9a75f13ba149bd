WITH sizes AS (
    SELECT run_id, test_name, variant, weight, count(user_id) AS users
    FROM (SELECT * FROM run_ends, ab_variants) LEFT JOIN grouped USING (run_id, test_name, variant)
    GROUP BY ALL
)
SELECT *,
    sum((users - expected_users) ** 2 / expected_users) OVER (PARTITION BY run_id, test_name)
        AS chi_square
FROM (
    SELECT run_id, test_name, variant, users,
        CASE WHEN count(*) OVER test > 1 AND min(weight) OVER test > 0
            THEN sum(users) OVER test * weight / sum(weight) OVER test END AS expected_users
    FROM sizes WINDOW test AS (PARTITION BY run_id, test_name) QUALIFY sum(users) OVER test > 0
)
