SELECT run_id, dimension, segment, count(DISTINCT user_id) AS installs,
    count(DISTINCT user_id) FILTER (event_name = 'tutorial_complete') AS tutorial,
    count(DISTINCT user_id) FILTER (event_name = 'gacha_summon') AS gacha,
    count(DISTINCT user_id) FILTER (is_purchase) AS purchase,
    round(1000 * tutorial / installs) / 10 AS pct_tutorial,
    round(1000 * gacha / installs) / 10 AS pct_gacha,
    round(1000 * purchase / installs) / 10 AS pct_purchase
FROM (
    SELECT run_id, user_id, unnest(['platform', 'source']) AS dimension,
        unnest([platform, install_source]) AS segment
    FROM installed
)
JOIN parsed USING (run_id, user_id) GROUP BY 1, 2, 3
