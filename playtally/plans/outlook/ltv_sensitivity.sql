WITH yields AS (
    SELECT run_id, sum(earned) FILTER (age BETWEEN 0 AND 30)
        / nullif(count(*) FILTER (active AND age BETWEEN 0 AND 30), 0) AS arpdau
    FROM dated JOIN player_days USING (run_id, user_id) GROUP BY 1
),
shifted AS (
    SELECT run_id, shift::INT AS shift_pp, arpdau,
        coalesce(returned / eligible, 0) + if(age = 0, 0, shift / 100) AS rate
    FROM (SELECT * FROM yields, range(-5, 6) AS shifts(shift), range(31) AS days(age))
    LEFT JOIN life_days USING (run_id, age)
)
SELECT *, ltv_d30 - max(ltv_d30) FILTER (shift_pp = 0) OVER (PARTITION BY run_id) AS ltv_change
FROM (
    SELECT run_id, shift_pp, arpdau, arpdau * sum(least(greatest(rate, 0), 1)) AS ltv_d30
    FROM shifted GROUP BY 1, 2, 3
)
