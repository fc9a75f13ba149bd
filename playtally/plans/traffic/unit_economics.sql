SELECT run_id, install_source, count(user_id) AS installs, coalesce(sum(spend), 0)::DOUBLE AS revenue,
    revenue / nullif(installs, 0) AS ltv, cac_usd, ltv / nullif(cac_usd, 0) AS roi,
    revenue - installs * cac_usd AS profit_usd
FROM installed FULL JOIN (SELECT * FROM run_ends, channel_costs) USING (run_id, install_source)
GROUP BY run_id, install_source, cac_usd
