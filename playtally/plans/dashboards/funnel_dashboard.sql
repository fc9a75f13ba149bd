SELECT run_id, unnest([1, 2, 3, 4]) AS step_order,
    unnest(['Install', 'Tutorial Complete', 'First Gacha', 'First Purchase']) AS step,
    unnest(counts) AS users,
    round(1000 * unnest(counts) / nullif(counts[1], 0)) / 10 AS pct_of_install
FROM (
    SELECT run_id, [
        count(DISTINCT user_id) FILTER (is_install),
        count(DISTINCT user_id) FILTER (event_name = 'tutorial_complete'),
        count(DISTINCT user_id) FILTER (event_name = 'gacha_summon'),
        count(DISTINCT user_id) FILTER (is_purchase)
    ] AS counts
    FROM log GROUP BY 1
)
