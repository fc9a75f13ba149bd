SELECT run_id, user_id, installed.install_source, count(*) FILTER (is_session) AS sessions,
    count(*) FILTER (event_name = 'stage_complete') AS stages_completed,
    count(*) FILTER (is_purchase) AS purchases,
    max(session_duration_sec) FILTER (event_name = 'session_end') AS longest_session_sec,
    sessions <= 2 AND coalesce(longest_session_sec, 0) <= 300 AND stages_completed + purchases = 0
        AS is_suspect
FROM unique_log JOIN installed USING (run_id, user_id) GROUP BY 1, 2, 3
