WITH logins AS (
    SELECT *, age - dense_rank() OVER (PARTITION BY run_id, user_id ORDER BY age) AS island,
        ((login_streak - 1) % 30 + 30) % 30 + 1 AS due_day, login_streak % 7 = 0 AS due_bonus
    FROM unique_log WHERE event_name = 'daily_login'
)
SELECT run_id, event_id, user_id,
    dense_rank() OVER (PARTITION BY run_id, user_id, island ORDER BY age) AS expected_streak,
    login_streak AS logged_streak,
    (login_streak = expected_streak OR (login_streak = 0 AND age = 0)) IS TRUE AS streak_ok,
    (reward_day = due_day AND is_streak_bonus = due_bonus
        AND reward_currency = if(due_bonus, 'gems', 'gold')
        AND reward_amount = if(due_bonus, 50 * login_streak / 7, 100 * due_day)) IS TRUE AS reward_ok
FROM logins QUALIFY NOT (streak_ok AND reward_ok)
