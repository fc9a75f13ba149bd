WITH rates AS (
    SELECT run_id, test_name, variant, [avg(d7::INT), avg(paid::INT)] AS rates,
        min(count(*)) OVER (PARTITION BY run_id, test_name) AS smallest_group
    FROM grouped JOIN players USING (run_id, user_id) GROUP BY 1, 2, 3
),
lifted AS (
    SELECT *, rate * (1 + lift_pct / 100) AS goal
    FROM (SELECT *, unnest(['d7', 'conversion']) AS metric, unnest(r.rates) AS rate FROM rates r),
        (VALUES (5), (10), (25)) AS lifts(lift_pct)
    WHERE variant = 'control'
)
SELECT run_id, test_name, metric, lift_pct, rate AS control_rate,
    CASE WHEN rate > 0 AND goal <= 1 THEN
        (1.959964 + 0.841621) ** 2 * (rate * (1 - rate) + goal * (1 - goal)) / (goal - rate) ** 2
    END AS required_users,
    smallest_group, smallest_group >= required_users AS enough
FROM lifted
