SELECT run_id, event_date, coalesce(install_source, '') AS install_source,
    count(DISTINCT user_id) FILTER (is_install) AS installs,
    count(DISTINCT user_id) FILTER (age >= 1) AS returning_users,
    if(installs > 10, round(10000 * returning_users / installs) / 100, NULL) AS return_ratio_pct
FROM log WHERE is_session GROUP BY 1, 2, 3
