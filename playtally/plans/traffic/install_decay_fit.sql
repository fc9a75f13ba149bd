SELECT run_id, count(*) AS days, sum(arrivals)::BIGINT AS installs,
    0 - regr_slope(ln(arrivals), t) AS decay_rate,
    exp(regr_intercept(ln(arrivals), t)) AS initial_installs
FROM (
    SELECT run_id, cohort_date - start_date AS t, count(DISTINCT user_id) AS arrivals
    FROM log JOIN run_settings USING (run_id)
    WHERE is_install AND t >= 0 AND t < duration_days GROUP BY 1, 2
)
GROUP BY 1 HAVING count(*) >= 2
