SELECT run_id, reached AS chapter, count(DISTINCT user_id) AS users_reached, count(*) AS completions,
    count(DISTINCT user_id) FILTER (reached = highest) AS users_highest
FROM (
    SELECT run_id, user_id, coalesce(chapter, 0) AS reached,
        max(coalesce(chapter, 0)) OVER (PARTITION BY run_id, user_id) AS highest
    FROM log WHERE event_name = 'stage_complete'
)
GROUP BY ALL
