SELECT run_id, chapter, stage, printf('ch%02d_st%02d', chapter, stage) AS stage_id,
    count(*) FILTER (event_name = 'stage_start') AS attempts,
    count(*) FILTER (event_name = 'stage_complete') AS wins,
    count(*) FILTER (event_name = 'stage_fail') AS fails,
    count(DISTINCT user_id) AS users, wins / nullif(wins + fails, 0) AS win_rate,
    avg(stars) FILTER (event_name = 'stage_complete') AS avg_stars,
    avg(team_power / nullif(required_power, 0))
        FILTER (event_name = 'stage_fail' AND required_power > 0) AS avg_fail_power_ratio
FROM unique_log
WHERE event_name IN ('stage_start', 'stage_complete', 'stage_fail')
    AND chapter IS NOT NULL AND stage IS NOT NULL
GROUP BY 1, 2, 3
