WITH checked AS (
    SELECT run_id, event_name, event_id, p,
        CASE WHEN event_name NOT IN (SELECT event_name FROM payload_fields) THEN 'unknown_event'
            WHEN json_type(p) IS DISTINCT FROM 'OBJECT' THEN 'not_an_object' END AS flaw
    FROM parsed
),
present AS (
    SELECT run_id, event_name, event_id, entry.key AS field_name,
        CASE WHEN regexp_full_match(entry.value::VARCHAR, '-?\d+') THEN 'integer'
            WHEN entry.type = 'DOUBLE' THEN 'number'
            WHEN entry.type = 'VARCHAR' THEN 'string'
            ELSE lower(entry.type) END AS found
    FROM checked, json_each(p) AS entry WHERE flaw IS NULL
)
SELECT run_id, event_name, field_name, problem, count(*) AS events, min(event_id) AS example_event_id
FROM (
    SELECT run_id, event_name, event_id, '' AS field_name, flaw AS problem FROM checked
    UNION ALL
    SELECT run_id, event_name, event_id, field_name, 'missing'
    FROM checked JOIN payload_fields USING (event_name)
    WHERE flaw IS NULL AND is_required AND coalesce(json_type(p -> field_name), 'NULL') = 'NULL'
    UNION ALL
    SELECT run_id, event_name, event_id, field_name,
        CASE WHEN field_type IS NULL THEN 'unexpected'
            WHEN found = 'integer' AND field_type = 'number' THEN NULL
            WHEN found NOT IN ('null', field_type) THEN 'wrong_type' END
    FROM present LEFT JOIN payload_fields USING (event_name, field_name)
)
WHERE problem IS NOT NULL GROUP BY ALL
