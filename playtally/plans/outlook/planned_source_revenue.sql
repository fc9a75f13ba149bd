SELECT run_id, install_source, avg(spend::DOUBLE) * coalesce(max(planned), 0) AS base
FROM installed
LEFT JOIN (SELECT install_source, sum(installs) AS planned FROM install_plan GROUP BY 1)
    USING (install_source)
GROUP BY 1, 2
