SELECT run_id, event_date, coalesce(currency, '') AS currency,
    coalesce(if(event_name = 'economy_source', source, sink), '') AS reason,
    coalesce(sum(amount) FILTER (event_name = 'economy_source'), 0)::BIGINT AS inflow,
    coalesce(sum(amount) FILTER (event_name = 'economy_sink'), 0)::BIGINT AS outflow,
    inflow - outflow AS net, count(*) AS events, count(DISTINCT user_id) AS users
FROM unique_log WHERE event_name IN ('economy_source', 'economy_sink') GROUP BY 1, 2, 3, 4
