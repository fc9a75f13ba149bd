WITH visits AS (SELECT run_id, platform, event_date, user_id FROM parsed WHERE is_session)
SELECT d.*,
    count(DISTINCT user_id) FILTER (v.event_date = d.event_date) AS dau,
    count(DISTINCT user_id) FILTER (v.event_date > d.event_date - 7) AS wau,
    count(DISTINCT user_id) AS mau
FROM (SELECT run_id, platform, event_date, count(*) AS sessions FROM visits GROUP BY ALL) d
JOIN visits v USING (run_id, platform)
WHERE v.event_date BETWEEN d.event_date - 29 AND d.event_date
GROUP BY ALL
