WITH days AS (
    SELECT run_id, user_id, age, count(*) FILTER (is_session)::DOUBLE AS sessions,
        count(*) FILTER (event_name = 'gacha_summon')::DOUBLE AS pulls,
        count(*) FILTER (event_name = 'ad_completed')::DOUBLE AS ad_views, sum(dollars)::DOUBLE AS revenue,
        min(age) FILTER (bool_or(is_purchase)) OVER (PARTITION BY run_id, user_id) AS first_paid
    FROM unique_log GROUP BY run_id, user_id, age
),
segmented AS (
    SELECT *, unnest([if(age < 30, 'new', 'veteran'), if(first_paid < age, 'payer', 'non_payer')]) AS segment
    FROM days WHERE sessions > 0
),
measured AS (
    SELECT run_id, user_id, segment, metric, avg(amount) AS amount
    FROM (UNPIVOT segmented ON sessions, pulls, ad_views, revenue INTO NAME metric VALUE amount) GROUP BY ALL
),
moments AS (
    SELECT run_id, test_name, segment, variant, metric, count(*) AS users, avg(amount) AS mean_value,
        var_pop(amount) / count(*) AS noise
    FROM measured JOIN grouped USING (run_id, user_id) GROUP BY ALL
)
SELECT v.* EXCLUDE (noise), v.mean_value - c.mean_value AS effect,
    effect - 1.96 * sqrt(v.noise + c.noise) AS ci_low, effect + 1.96 * sqrt(v.noise + c.noise) AS ci_high
FROM moments v LEFT JOIN moments c
    ON (v.run_id, v.test_name, v.segment, v.metric) = (c.run_id, c.test_name, c.segment, c.metric)
    AND c.variant = 'control' AND v.variant <> 'control' AND least(v.users, c.users) >= 2
