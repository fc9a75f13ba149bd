SELECT run_id, top_pct, total_payers, top_payers, sum(spend)::DOUBLE AS total_revenue,
    sum(spend) FILTER (place <= top_payers)::DOUBLE AS top_revenue,
    round(1000 * top_revenue / nullif(total_revenue, 0)) / 10 AS top_share_pct
FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, top_pct ORDER BY spend DESC) AS place,
        count(*) OVER (PARTITION BY run_id, top_pct) AS total_payers,
        ceil(total_payers * top_pct / 100)::BIGINT AS top_payers
    FROM (SELECT run_id, spend, unnest([1, 5, 10]) AS top_pct FROM players WHERE paid)
)
GROUP BY 1, 2, 3, 4
