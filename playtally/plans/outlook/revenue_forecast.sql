WITH scenarios AS (SELECT DISTINCT run_id, run_end FROM dated),
arrivals AS (
    SELECT run_id, cohort_date AS born, 1 AS installs, false AS planned FROM dated
    UNION ALL
    SELECT run_id, plan_date, installs, true FROM scenarios JOIN install_plan ON plan_date > run_end
),
income AS (
    SELECT run_id, born + age AS forecast_date, planned, installs * (earned / eligible) AS amount
    FROM arrivals JOIN life_days USING (run_id)
)
SELECT run_id, forecast_date, coalesce(sum(amount) FILTER (NOT planned), 0) AS existing_revenue,
    coalesce(sum(amount) FILTER (planned), 0) AS new_revenue,
    existing_revenue + new_revenue AS total_revenue
FROM (SELECT run_id, run_end + unnest(range(1, 61))::INT AS forecast_date FROM scenarios)
LEFT JOIN income USING (run_id, forecast_date) GROUP BY 1, 2
