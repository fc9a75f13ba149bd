-- Definitions that every query in the topic folders can use. A payload field is null where unreadable.
WITH parsed AS NOT MATERIALIZED (
    SELECT *,
        days_since_install AS age,
        (year(event_date) * 100 + month(event_date))::INT AS event_month,
        event_name = 'session_start' AS is_session,
        event_name = 'iap_purchase' AS is_purchase,
        try_cast(event_properties AS JSON) AS p,
        try_cast(ab_tests AS JSON) AS tests
    FROM game_events
),
log AS NOT MATERIALIZED (
    SELECT *,
        if(json_type(p -> 'ad_network') = 'VARCHAR', p ->> 'ad_network', NULL) AS ad_network,
        if(json_type(p -> 'banner_id') = 'VARCHAR', p ->> 'banner_id', NULL) AS banner_id,
        if(json_type(p -> 'currency') = 'VARCHAR', p ->> 'currency', NULL) AS currency,
        if(json_type(p -> 'fail_reason') = 'VARCHAR', p ->> 'fail_reason', NULL) AS fail_reason,
        if(json_type(p -> 'guild_id') = 'VARCHAR', p ->> 'guild_id', NULL) AS guild_id,
        if(json_type(p -> 'hero_rarity') = 'VARCHAR', p ->> 'hero_rarity', NULL) AS hero_rarity,
        if(json_type(p -> 'install_source') = 'VARCHAR', p ->> 'install_source', NULL) AS install_source,
        if(json_type(p -> 'placement') = 'VARCHAR', p ->> 'placement', NULL) AS placement,
        if(json_type(p -> 'product_id') = 'VARCHAR', p ->> 'product_id', NULL) AS product_id,
        if(json_type(p -> 'product_name') = 'VARCHAR', p ->> 'product_name', NULL) AS product_name,
        if(json_type(p -> 'result') = 'VARCHAR', p ->> 'result', NULL) AS result,
        if(json_type(p -> 'reward_currency') = 'VARCHAR', p ->> 'reward_currency', NULL)
            AS reward_currency,
        if(json_type(p -> 'sink') = 'VARCHAR', p ->> 'sink', NULL) AS sink,
        if(json_type(p -> 'source') = 'VARCHAR', p ->> 'source', NULL) AS source,
        if(json_type(p -> 'step_name') = 'VARCHAR', p ->> 'step_name', NULL) AS step_name,
        if(json_type(p -> 'summon_cost_currency') = 'VARCHAR', p ->> 'summon_cost_currency', NULL)
            AS summon_cost_currency,
        try_cast(regexp_extract(p ->> 'amount', '^-?\d+$') AS BIGINT) AS amount,
        try_cast(regexp_extract(p ->> 'arena_rating', '^-?\d+$') AS BIGINT) AS arena_rating,
        try_cast(regexp_extract(p ->> 'balance_after', '^-?\d+$') AS BIGINT) AS balance_after,
        try_cast(regexp_extract(p ->> 'chapter', '^-?\d+$') AS BIGINT) AS chapter,
        try_cast(regexp_extract(p ->> 'damage_dealt', '^-?\d+$') AS BIGINT) AS damage_dealt,
        try_cast(regexp_extract(p ->> 'events_count', '^-?\d+$') AS BIGINT) AS events_count,
        try_cast(regexp_extract(p ->> 'gems_balance', '^-?\d+$') AS BIGINT) AS gems_balance,
        try_cast(regexp_extract(p ->> 'gems_spent', '^-?\d+$') AS BIGINT) AS gems_spent,
        try_cast(regexp_extract(p ->> 'gold_balance', '^-?\d+$') AS BIGINT) AS gold_balance,
        try_cast(regexp_extract(p ->> 'gold_spent', '^-?\d+$') AS BIGINT) AS gold_spent,
        try_cast(regexp_extract(p ->> 'login_streak', '^-?\d+$') AS BIGINT) AS login_streak,
        try_cast(regexp_extract(p ->> 'new_level', '^-?\d+$') AS BIGINT) AS new_level,
        try_cast(regexp_extract(p ->> 'pity_counter_after', '^-?\d+$') AS BIGINT) AS pity_counter_after,
        try_cast(regexp_extract(p ->> 'pity_counter_before', '^-?\d+$') AS BIGINT)
            AS pity_counter_before,
        try_cast(regexp_extract(p ->> 'purchase_number', '^-?\d+$') AS BIGINT) AS purchase_number,
        try_cast(regexp_extract(p ->> 'rating_change', '^-?\d+$') AS BIGINT) AS rating_change,
        try_cast(regexp_extract(p ->> 'required_power', '^-?\d+$') AS BIGINT) AS required_power,
        try_cast(regexp_extract(p ->> 'reward_amount', '^-?\d+$') AS BIGINT) AS reward_amount,
        try_cast(regexp_extract(p ->> 'reward_day', '^-?\d+$') AS BIGINT) AS reward_day,
        try_cast(regexp_extract(p ->> 'session_duration_sec', '^-?\d+$') AS BIGINT)
            AS session_duration_sec,
        try_cast(regexp_extract(p ->> 'stage', '^-?\d+$') AS BIGINT) AS stage,
        try_cast(regexp_extract(p ->> 'stages_played', '^-?\d+$') AS BIGINT) AS stages_played,
        try_cast(regexp_extract(p ->> 'stars', '^-?\d+$') AS BIGINT) AS stars,
        try_cast(regexp_extract(p ->> 'step_number', '^-?\d+$') AS BIGINT) AS step_number,
        try_cast(regexp_extract(p ->> 'steps_skipped', '^-?\d+$') AS BIGINT) AS steps_skipped,
        try_cast(regexp_extract(p ->> 'summon_cost_amount', '^-?\d+$') AS BIGINT) AS summon_cost_amount,
        try_cast(regexp_extract(p ->> 'summon_index', '^-?\d+$') AS BIGINT) AS summon_index,
        try_cast(regexp_extract(p ->> 'team_power', '^-?\d+$') AS BIGINT) AS team_power,
        try_cast(regexp_extract(p ->> 'time_since_last_session_sec', '^-?\d+$') AS BIGINT)
            AS time_since_last_session_sec,
        try_cast(regexp_extract(p ->> 'total_duration_sec', '^-?\d+$') AS BIGINT) AS total_duration_sec,
        CASE p ->> 'is_first_clear' WHEN 'true' THEN true WHEN 'false' THEN false END AS is_first_clear,
        CASE p ->> 'is_first_purchase' WHEN 'true' THEN true WHEN 'false' THEN false END
            AS is_first_purchase,
        CASE p ->> 'is_first_session' WHEN 'true' THEN true WHEN 'false' THEN false END
            AS is_first_session,
        CASE p ->> 'is_skipped' WHEN 'true' THEN true WHEN 'false' THEN false END AS is_skipped,
        CASE p ->> 'is_streak_bonus' WHEN 'true' THEN true WHEN 'false' THEN false END
            AS is_streak_bonus,
        CASE p ->> 'pity_triggered' WHEN 'true' THEN true WHEN 'false' THEN false END AS pity_triggered,
        try_cast(p ->> 'price_usd' AS DECIMAL(18, 6)) AS price,
        if(is_purchase, coalesce(price, 0), 0) AS dollars,
        is_session AND is_first_session IS TRUE AS is_install
    FROM parsed
),
unique_log AS NOT MATERIALIZED (
    SELECT * FROM log QUALIFY row_number() OVER (PARTITION BY run_id, event_id) = 1
),
players AS (
    SELECT run_id, user_id,
        bool_or(is_session) AS played,
        bool_or(is_session AND age >= 1) AS d1,
        bool_or(is_session AND age >= 7) AS d7,
        bool_or(is_session AND age >= 30) AS d30,
        bool_or(is_purchase) AS paid,
        sum(dollars) AS spend
    FROM log GROUP BY ALL
),
run_ends AS (
    SELECT run_id, max(event_date) AS run_end FROM game_events GROUP BY ALL
),
installed AS (
    SELECT players.*, cohort_date, platform, country, run_end,
        coalesce(install_source, '') AS install_source
    FROM log JOIN players USING (run_id, user_id) JOIN run_ends USING (run_id)
    WHERE is_install
    QUALIFY row_number() OVER (PARTITION BY run_id, user_id ORDER BY event_timestamp, event_id) = 1
),
dated AS (
    SELECT * FROM installed WHERE cohort_date <> DATE '1970-01-01'
),
batched AS (
    SELECT *,
        count(*) OVER batch > 10 AND sum(d1::INT) OVER batch * 100 < 15 * count(*) OVER batch AS bad
    FROM installed WINDOW batch AS (PARTITION BY run_id, cohort_date, install_source)
),
player_days AS (
    SELECT run_id, user_id, age, bool_or(is_session) AS active, sum(dollars) AS earned
    FROM log GROUP BY ALL
),
life_days AS (
    SELECT run_id, age::INT AS age, count(*) AS eligible, count(*) FILTER (active) AS returned,
        coalesce(sum(earned), 0) AS earned
    FROM (SELECT *, unnest(range(91)) AS age FROM dated)
    LEFT JOIN player_days USING (run_id, user_id, age)
    WHERE age <= run_end - cohort_date
    GROUP BY ALL
),
assignments AS (
    SELECT ab_tests, entry.key AS test_name, entry.value ->> '$' AS variant
    FROM (SELECT DISTINCT ab_tests, tests FROM parsed WHERE json_type(tests) = 'OBJECT'),
        json_each(tests) AS entry
    WHERE entry.type = 'VARCHAR' AND (entry.value ->> '$') <> ''
),
grouped AS (
    SELECT run_id, user_id, test_name, max(variant) AS variant
    FROM game_events JOIN assignments USING (ab_tests) GROUP BY ALL
),
lines AS (
    SELECT *, split_part(file_name, '/', 1) AS run_id, try_cast(line_text AS JSON) AS j,
        coalesce(json_type(j) = 'OBJECT', false) AS is_object
    FROM event_lines
)
