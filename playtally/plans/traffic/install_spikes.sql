WITH counted AS (
    SELECT run_id, cohort_date, coalesce(install_source, '') AS install_source,
        count(DISTINCT user_id) AS arrivals
    FROM log WHERE is_install GROUP BY 1, 2, 3
),
calendar AS (
    SELECT run_id, start_date + unnest(range(duration_days))::INT AS cohort_date FROM run_settings
),
daily AS (
    SELECT run_id, cohort_date, install_source, coalesce(arrivals, 0) AS installs,
        median(coalesce(arrivals, 0)) OVER (PARTITION BY run_id, install_source) AS median_installs
    FROM calendar JOIN (SELECT DISTINCT run_id, install_source FROM counted) USING (run_id)
    LEFT JOIN counted USING (run_id, cohort_date, install_source)
)
SELECT *, median(abs(installs - median_installs)) OVER (PARTITION BY run_id, install_source) AS mad,
    (installs - median_installs) / greatest(1.4826 * mad, 1) AS score,
    score > 3.5 AND installs > 10 AS is_spike
FROM daily QUALIFY installs > 0
