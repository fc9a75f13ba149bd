SELECT run_id, unnest(['jsonl', 'parquet']) AS format, stat, item, total
FROM (
    SELECT run_id, 'total_events' AS stat, '' AS item, count(*) AS total FROM log GROUP BY ALL
    UNION ALL
    SELECT run_id, 'unique_users', '', count(DISTINCT user_id) FROM log GROUP BY ALL
    UNION ALL
    SELECT run_id, 'total_installs', '', count(DISTINCT user_id) FILTER (is_install)
    FROM log GROUP BY ALL
    UNION ALL
    SELECT run_id, 'events_by_type', event_name, count(*) FROM log GROUP BY ALL
    UNION ALL
    SELECT run_id, 'installs_by_source', coalesce(install_source, ''), count(DISTINCT user_id)
    FROM log WHERE is_install GROUP BY ALL
)
