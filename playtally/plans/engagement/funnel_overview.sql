SELECT run_id, count(DISTINCT user_id) FILTER (is_install) AS installs,
    count(DISTINCT user_id) FILTER (event_name = 'tutorial_complete') AS tutorial,
    count(DISTINCT user_id) FILTER (event_name = 'gacha_summon') AS gacha,
    count(DISTINCT user_id) FILTER (is_purchase) AS purchase,
    round(1000 * tutorial / nullif(installs, 0)) / 10 AS pct_tutorial,
    round(1000 * gacha / nullif(installs, 0)) / 10 AS pct_gacha,
    round(1000 * purchase / nullif(installs, 0)) / 10 AS pct_purchase
FROM log GROUP BY 1
