WITH curve AS (
    SELECT run_id, install_source, age::INT AS day_n, count(*) AS eligible,
        sum(coalesce(sum(earned), 0)::DOUBLE / count(*))
            OVER (PARTITION BY run_id, install_source ORDER BY age) AS so_far
    FROM (SELECT *, unnest(range(run_end - cohort_date + 1)) AS age FROM dated)
    LEFT JOIN player_days USING (run_id, user_id, age)
    GROUP BY run_id, install_source, age
)
SELECT run_id, install_source, cac_usd, max(eligible) AS installs, max(day_n) AS observed_days,
    arg_max(so_far, day_n) AS ltv, min(day_n) FILTER (so_far >= cac_usd) AS payback_day
FROM curve LEFT JOIN channel_costs USING (install_source) GROUP BY 1, 2, 3
