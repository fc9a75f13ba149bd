WITH covered AS (
    SELECT run_id, promo_id, user_id, is_session, event_name = 'gacha_summon' AS is_pull, dollars,
        row_number() OVER (PARTITION BY run_id, event_id, promo_type ORDER BY start_date, promo_id) = 1
            AS leads
    FROM unique_log
    JOIN promo_calendar ON promo_type = 'standard' OR event_date BETWEEN start_date AND end_date
)
SELECT run_id, promo_id, count(DISTINCT user_id) FILTER (is_session) AS active_users,
    count(*) FILTER (is_pull) AS pulls, coalesce(sum(dollars), 0)::DOUBLE AS revenue,
    if(promo_type = 'limited', count(*) FILTER (is_pull AND leads), NULL) AS leading_pulls
FROM (SELECT * FROM run_ends, promo_calendar) LEFT JOIN covered USING (run_id, promo_id)
GROUP BY run_id, promo_id, promo_type
