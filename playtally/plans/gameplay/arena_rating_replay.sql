WITH RECURSIVE fights AS MATERIALIZED (
    SELECT run_id, user_id, (result IS NOT DISTINCT FROM 'win')::INT AS won,
        coalesce(rating_change, 0) AS logged,
        row_number() OVER (PARTITION BY run_id, user_id ORDER BY event_timestamp, event_id) - 1 AS battles
    FROM unique_log WHERE event_name = 'arena_battle_end'
),
replay(run_id, user_id, battles, wins, logged_rating, rating, deviates) AS (
    SELECT DISTINCT run_id, user_id, 0::BIGINT, 0::BIGINT, 1000::BIGINT, 1000::BIGINT, false FROM fights
    UNION ALL
    SELECT run_id, user_id, battles + 1, wins + won, logged_rating + logged, rating + due, logged <> due
    FROM (
        SELECT *, trunc(32 * (won - 1 / (1 + 10 ** ((1000 - rating) / 400))))::BIGINT AS due
        FROM replay JOIN fights USING (run_id, user_id, battles)
    )
)
SELECT run_id, user_id, max(r.battles) AS battles, max(r.wins) AS wins,
    max(r.wins) / max(r.battles) AS win_rate, arg_max(r.logged_rating, r.battles) AS logged_rating,
    max(r.logged_rating) AS peak_rating, arg_max(rating, r.battles) AS replayed_rating,
    count(*) FILTER (deviates) AS deviating_battles
FROM replay r GROUP BY 1, 2
