WITH checked AS (
    SELECT run_id, user_id, is_session, is_purchase, age, dollars, [
        true,
        run_id = 'baseline',
        event_date BETWEEN '2024-01-20' AND '2024-03-31',
        log.platform = 'android',
        log.country IN ('US', 'BR', 'DE'),
        (tests ->> 'gacha_pity_display') IS NOT DISTINCT FROM 'control',
        installed.install_source IS NOT DISTINCT FROM 'organic'
    ] AS meets
    FROM log LEFT JOIN installed USING (run_id, user_id)
),
filters AS (
    SELECT unnest(['none', 'run', 'dates', 'platform', 'country', 'variant', 'source', 'combined'])
        AS filter_name, unnest(range(1, 9)) AS place
)
SELECT filter_name, count(user_id) AS events, count(*) FILTER (is_session) AS sessions,
    count(DISTINCT (run_id, user_id)) FILTER (user_id IS NOT NULL) AS players,
    count(DISTINCT (run_id, user_id)) FILTER (is_purchase) AS payers,
    count(DISTINCT (run_id, user_id)) FILTER (is_session AND age >= 7) AS d7_players,
    coalesce(sum(dollars), 0)::DOUBLE AS revenue
FROM filters LEFT JOIN checked ON coalesce(meets[place], list_bool_and(meets))
GROUP BY 1
