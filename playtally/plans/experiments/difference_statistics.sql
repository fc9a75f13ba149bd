WITH moments AS (
    SELECT run_id, test_name, variant, metric, count(*) AS n, avg(x) AS mean, var_pop(x) AS v
    FROM (
        SELECT *, unnest(['d1', 'd7', 'conversion', 'revenue']) AS metric,
            unnest([d1::DOUBLE, d7::DOUBLE, paid::DOUBLE, spend::DOUBLE]) AS x
        FROM grouped JOIN players USING (run_id, user_id)
    )
    GROUP BY ALL HAVING n >= 2
)
SELECT run_id, test_name, t.variant, metric, t.n AS users, c.n AS control_users,
    c.mean AS control_mean, t.mean - c.mean AS diff,
    diff - 1.96 * sqrt(t.v / t.n + c.v / c.n) AS ci_low,
    diff + 1.96 * sqrt(t.v / t.n + c.v / c.n) AS ci_high,
    diff / nullif(sqrt((t.n * t.v + c.n * c.v) / (t.n + c.n - 2) * (1 / t.n + 1 / c.n)), 0) AS t_stat
FROM moments t JOIN moments c USING (run_id, test_name, metric)
WHERE c.variant = 'control' AND t.variant <> 'control'
