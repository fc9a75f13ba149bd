SELECT run_id, event_id, user_id, currency,
    lag(balance_after) OVER (PARTITION BY run_id, user_id, currency ORDER BY event_timestamp, event_id)
        + if(event_name = 'economy_source', amount, -amount) AS expected_balance,
    balance_after, balance_after - expected_balance AS discrepancy
FROM unique_log
WHERE event_name IN ('economy_source', 'economy_sink')
    AND currency IS NOT NULL AND amount IS NOT NULL AND balance_after IS NOT NULL
QUALIFY discrepancy <> 0
