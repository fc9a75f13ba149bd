WITH timed AS (
    SELECT run_id, user_id, event_date, age, is_session, is_purchase, dollars,
        if(event_name = 'session_end', session_duration_sec, NULL) AS seconds,
        sum(dollars) OVER (PARTITION BY run_id, user_id) > 100 AS is_whale,
        max(event_date) OVER (PARTITION BY run_id)
            - min(cohort_date) FILTER (is_session AND cohort_date <> DATE '1970-01-01')
                OVER (PARTITION BY run_id, user_id) AS oldest
    FROM log WHERE event_date <> DATE '1970-01-01'
),
visits AS (SELECT DISTINCT run_id, user_id, event_date FROM timed WHERE is_session),
monthly AS (
    SELECT run_id, count(DISTINCT (d.event_date, user_id)) AS monthly_users
    FROM (SELECT DISTINCT run_id, event_date FROM visits) d JOIN visits v USING (run_id)
    WHERE v.event_date BETWEEN d.event_date - 29 AND d.event_date GROUP BY 1
),
figures AS (
    SELECT run_id, nullif(count(DISTINCT (user_id, event_date)) FILTER (is_session), 0) AS active_days,
        [
            count(*) FILTER (is_session) / active_days,
            avg(seconds) / 60,
            active_days / max(monthly_users),
            100 * count(DISTINCT user_id) FILTER (is_session AND age >= 1 AND oldest >= 1)
                / nullif(count(DISTINCT user_id) FILTER (oldest >= 1), 0),
            100 * count(DISTINCT user_id) FILTER (is_session AND age >= 7 AND oldest >= 7)
                / nullif(count(DISTINCT user_id) FILTER (oldest >= 7), 0),
            100 * count(DISTINCT user_id) FILTER (is_session AND age >= 30 AND oldest >= 30)
                / nullif(count(DISTINCT user_id) FILTER (oldest >= 30), 0),
            100 - 100 * count(DISTINCT user_id) FILTER (is_purchase) / count(DISTINCT user_id),
            100 * sum(if(is_whale, dollars, 0)) / nullif(sum(dollars), 0)
        ] AS measured
    FROM timed LEFT JOIN monthly USING (run_id) GROUP BY 1
),
ranges(place, metric, low, high) AS (
    VALUES (1, 'sessions_per_active_day', 2, 4), (2, 'session_minutes', 5, 15),
        (3, 'sticky_factor', 0.15, 0.25), (4, 'd1_retention', 35, 45), (5, 'd7_retention', 15, 20),
        (6, 'd30_retention', 5, 10), (7, 'non_payer_pct', 95, 98), (8, 'whale_revenue_pct', 50, 60)
)
SELECT run_id, metric, measured[place] AS metric_value, low::DOUBLE AS healthy_from,
    high::DOUBLE AS healthy_to,
    CASE WHEN metric_value < low THEN 'low' WHEN metric_value <= high THEN 'healthy'
        WHEN metric_value > high THEN 'high' END AS verdict
FROM figures, ranges
