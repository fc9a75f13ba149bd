SELECT *,
    rank() OVER (PARTITION BY run_id ORDER BY d7_retention DESC)::INT AS retention_rank,
    rank() OVER (PARTITION BY run_id ORDER BY arpu DESC)::INT AS arpu_rank
FROM (
    SELECT run_id, install_source, count(*) AS installs,
        round(10000 * sum(d1::INT) / installs) / 100 AS d1_retention,
        round(10000 * sum(d7::INT) / installs) / 100 AS d7_retention,
        round(10000 * sum(d30::INT) / installs) / 100 AS d30_retention,
        round(10000 * sum(paid::INT) / installs) / 100 AS conversion_pct,
        round(100 * sum(spend) / installs) / 100 AS arpu
    FROM installed GROUP BY 1, 2
)
