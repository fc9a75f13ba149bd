SELECT run_id, event_month, sum(copies)::BIGINT AS rows_before, count(*) AS rows_after,
    count(*) FILTER (copies > 1) AS repeated_events,
    sum(copies * dollars)::DOUBLE AS revenue_before, sum(dollars)::DOUBLE AS revenue_after
FROM (SELECT run_id, event_month, event_id, dollars, count(*) AS copies FROM log GROUP BY ALL)
GROUP BY ALL
