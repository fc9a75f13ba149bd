WITH veterans AS (
    SELECT run_id, user_id, test_name, max(variant) AS variant
    FROM parsed JOIN assignments USING (ab_tests)
    WHERE age >= 30 AND test_name = 'late_game_offer' GROUP BY ALL
),
later AS (
    SELECT run_id, user_id, bool_or(is_session AND age >= 60) AS d60, bool_or(is_purchase) AS paid,
        sum(dollars) AS spend
    FROM log WHERE age >= 30 GROUP BY ALL
)
SELECT run_id, test_name, variant, count(*) AS users, metric, avg(x) AS mean, var_pop(x) AS variance
FROM (
    SELECT *, unnest(['d60', 'conversion', 'revenue']) AS metric,
        unnest([d60::DOUBLE, paid::DOUBLE, spend::DOUBLE]) AS x
    FROM veterans JOIN later USING (run_id, user_id)
)
GROUP BY ALL
