WITH firsts AS (SELECT run_id, user_id, min(age) AS first_paid FROM log WHERE is_purchase GROUP BY ALL),
snapshots AS (
    SELECT run_id, age, p, if(first_paid <= age, 'payer', 'non_payer') AS segment
    FROM log LEFT JOIN firsts USING (run_id, user_id) WHERE event_name = 'player_state_snapshot'
    QUALIFY row_number() OVER (PARTITION BY run_id, user_id, age ORDER BY event_timestamp DESC, event_id DESC) = 1
),
holdings AS (
    SELECT *, try_cast(regexp_extract(p ->> (currency || '_balance'), '^-?\d+$') AS BIGINT) AS balance
    FROM snapshots, unnest(['gold', 'gems', 'energy', 'summon_tickets']) AS currencies(currency)
)
SELECT run_id, age AS days_since_install, segment, currency, count(*) AS players, avg(balance) AS mean_balance,
    list(balance ORDER BY balance)[(players + 1) // 2] AS median_balance,
    list(balance ORDER BY balance)[(9 * players + 9) // 10] AS p90_balance
FROM holdings WHERE balance IS NOT NULL GROUP BY 1, 2, 3, 4
