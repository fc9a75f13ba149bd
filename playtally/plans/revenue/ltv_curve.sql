SELECT run_id, age::INT AS day_n, count(*) AS eligible,
    coalesce(sum(earned), 0)::DOUBLE / eligible AS revenue_per_player,
    sum(revenue_per_player) OVER (PARTITION BY run_id ORDER BY age) AS ltv
FROM (SELECT *, unnest(range(run_end - cohort_date + 1)) AS age FROM dated)
LEFT JOIN player_days USING (run_id, user_id, age)
GROUP BY run_id, age
