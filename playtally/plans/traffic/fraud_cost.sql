SELECT run_id, cohort_date, install_source, count(*) AS installs, count(*) FILTER (d1) AS returned,
    installs * max(cac_usd) AS cost_usd, sum(spend)::DOUBLE AS revenue, cost_usd - revenue AS loss_usd
FROM batched LEFT JOIN channel_costs USING (install_source) WHERE bad GROUP BY 1, 2, 3
