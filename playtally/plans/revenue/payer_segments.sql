WITH buyers AS (
    SELECT run_id, user_id, count(*) AS purchases FROM unique_log WHERE is_purchase GROUP BY ALL
)
SELECT run_id,
    CASE WHEN NOT paid THEN 'non_payer' WHEN spend < 10 THEN 'minnow'
        WHEN spend <= 100 THEN 'dolphin' ELSE 'whale' END AS segment,
    count(*) AS players, count(*) FILTER (purchases >= 2) AS repeat_buyers,
    sum(spend)::DOUBLE AS revenue,
    count(*) / sum(count(*)) OVER (PARTITION BY run_id) AS player_share,
    sum(spend) / nullif(sum(sum(spend)) OVER (PARTITION BY run_id), 0) AS revenue_share
FROM players LEFT JOIN buyers USING (run_id, user_id) GROUP BY 1, 2
