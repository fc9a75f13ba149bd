SELECT run_id, cohort_date, install_source, count(*) AS installs,
    if(cohort_date + 1 <= run_end, round(10000 * sum(d1::INT) / installs) / 100, NULL) AS d1_retention,
    if(cohort_date + 7 <= run_end, round(10000 * sum(d7::INT) / installs) / 100, NULL) AS d7_retention,
    if(cohort_date + 30 <= run_end, round(10000 * sum(d30::INT) / installs) / 100, NULL) AS d30_retention
FROM dated GROUP BY 1, 2, 3, run_end
