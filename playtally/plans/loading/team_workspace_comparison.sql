WITH teams AS (SELECT printf('team_%02d', range) AS team FROM range(1, 14)),
held AS (
    SELECT 'shared' AS team, run_id, user_id, is_purchase, price FROM log
    UNION ALL
    SELECT team, run_id, coalesce(user_id, ''), event_name = 'iap_purchase',
        try_cast(try_cast(event_properties AS JSON) ->> 'price_usd' AS DECIMAL(18, 6))
    FROM (SELECT DISTINCT team, run_id, file_name FROM load_requests WHERE run_id <> '')
    JOIN teams USING (team) JOIN flat_events USING (file_name)
),
totals AS (
    SELECT team AS workspace, coalesce(run_id, '') AS run_id, count(user_id) AS events,
        count(DISTINCT user_id) AS users, count(DISTINCT user_id) FILTER (is_purchase) AS payers,
        coalesce(sum(price) FILTER (is_purchase), 0)::DOUBLE AS revenue,
        revenue / nullif(users, 0) AS arpu
    FROM held FULL JOIN teams USING (team) GROUP BY 1, 2
)
SELECT *,
    arpu - (SELECT arpu FROM totals WHERE workspace = 'shared' AND run_id = 'baseline') AS arpu_delta
FROM totals
