WITH spans AS (
    SELECT run_id, count(*) AS total_events, count(DISTINCT user_id) AS total_users,
        min(event_date) AS first_date, max(event_date) AS last_date,
        (last_date - first_date + 1)::INT AS days, count(*) FILTER (is_purchase) AS total_purchases
    FROM parsed GROUP BY 1
),
rates AS (
    SELECT run_id, count(*) FILTER (paid) AS paying_users, sum(spend)::DOUBLE AS revenue,
        round(10000 * paying_users / count(*)) / 100 AS conversion_pct,
        round(100 * sum(spend) / count(*)) / 100 AS arpu,
        count(*) FILTER (played) AS d0_users,
        round(10000 * sum(d1::INT) / nullif(d0_users, 0)) / 100 AS d1_retention,
        round(10000 * sum(d7::INT) / nullif(d0_users, 0)) / 100 AS d7_retention,
        round(10000 * sum(d30::INT) / nullif(d0_users, 0)) / 100 AS d30_retention
    FROM players GROUP BY 1
)
SELECT * FROM spans JOIN rates USING (run_id)
