WITH visits AS (SELECT DISTINCT run_id, event_date, user_id FROM parsed WHERE is_session)
SELECT run_id, d.event_date,
    count(DISTINCT user_id) FILTER (v.event_date = d.event_date) AS dau,
    count(DISTINCT user_id) FILTER (v.event_date > d.event_date - 7) AS wau,
    count(DISTINCT user_id) AS mau, dau / mau AS sticky_factor
FROM (SELECT DISTINCT run_id, event_date FROM visits) d JOIN visits v USING (run_id)
WHERE v.event_date BETWEEN d.event_date - 29 AND d.event_date
GROUP BY 1, 2
