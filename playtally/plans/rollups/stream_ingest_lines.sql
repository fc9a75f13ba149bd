SELECT run_id, count(*) AS received, count(DISTINCT id) AS stored,
    count(*) - count(id) AS quarantined, count(id) - count(DISTINCT id) AS duplicates
FROM (
    SELECT run_id, if(json_type(j -> 'event_id') = 'VARCHAR', nullif(j ->> 'event_id', ''), NULL) AS id
    FROM lines
)
GROUP BY ALL
