WITH starts AS (SELECT test_name, max(min_days) AS min_days FROM ab_variants GROUP BY ALL),
curve AS (
    SELECT run_id, test_name, variant, age::INT AS day_n, count(*) AS eligible,
        coalesce(sum(earned), 0)::DOUBLE AS revenue,
        sum(revenue / eligible) OVER (PARTITION BY run_id, test_name, variant ORDER BY age) AS ltv
    FROM (
        SELECT *, unnest(range(greatest(min_days, 0), run_end - cohort_date + 1)) AS age
        FROM dated JOIN grouped USING (run_id, user_id) LEFT JOIN starts USING (test_name)
    )
    LEFT JOIN player_days USING (run_id, user_id, age)
    GROUP BY run_id, test_name, variant, age
)
SELECT *, ltv - max(ltv) FILTER (variant = 'control') OVER (PARTITION BY run_id, test_name, day_n) AS ltv_diff
FROM curve
