WITH verdicts AS (
    SELECT run_id, user_id,
        count(*) FILTER (is_session) <= 2
        AND count(*) FILTER (event_name = 'session_end' AND session_duration_sec > 300) = 0
        AND count(*) FILTER (event_name IN ('stage_complete', 'iap_purchase')) = 0 AS is_suspect
    FROM unique_log GROUP BY 1, 2
),
sources AS (
    SELECT run_id, install_source, count(*) AS installs, count(*) FILTER (is_suspect) AS suspects,
        suspects / installs AS suspect_share
    FROM installed JOIN verdicts USING (run_id, user_id) GROUP BY 1, 2
)
SELECT s.*,
    s.installs * (greatest(s.suspect_share, o.suspect_share) - o.suspect_share) AS estimated_bots,
    estimated_bots * cac_usd AS wasted_usd
FROM sources s LEFT JOIN channel_costs USING (install_source)
LEFT JOIN sources o ON o.run_id = s.run_id AND o.install_source = 'organic'
