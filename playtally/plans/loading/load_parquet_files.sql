SELECT split_part(file_name, '/', 1) AS run_id,
    coalesce(COLUMNS(['event_id', 'event_name']), ''),
    date_trunc('millisecond', coalesce(f.event_timestamp, '1970-01-01')) AS event_timestamp,
    coalesce(COLUMNS(['user_id', 'session_id', 'device_id', 'platform', 'os_version']), ''),
    coalesce(COLUMNS(['app_version', 'device_model', 'country', 'language']), ''),
    coalesce(COLUMNS(['player_level', 'vip_level', 'total_spent_usd', 'days_since_install']), 0),
    coalesce(try_strptime(left(cohort_date, 10), '%Y-%m-%d')::DATE, '1970-01-01') AS cohort_date,
    coalesce(current_chapter, 0) AS current_chapter,
    coalesce(COLUMNS(['ab_tests', 'event_properties']), '{}'),
    coalesce(f.event_timestamp::DATE, '1970-01-01') AS event_date
FROM flat_events f
