WITH present AS (
    SELECT event_name, entry.key AS field_name, entry.value ->> '$' AS text,
        CASE WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN entry.type = 'VARCHAR' THEN 'string' ELSE lower(entry.type) END AS kind
    FROM parsed, json_each(p) AS entry WHERE json_type(p) = 'OBJECT'
)
SELECT event_name, field_name, kind AS json_type, count(*) AS events,
    count(*) / any_value(total) AS fill_rate,
    min(try_cast(text AS DOUBLE)) FILTER (kind = 'number') AS min_value,
    max(try_cast(text AS DOUBLE)) FILTER (kind = 'number') AS max_value,
    if(kind = 'string', count(DISTINCT text), NULL) AS distinct_strings
FROM present
JOIN (SELECT event_name, count(*) AS total FROM game_events GROUP BY ALL) USING (event_name)
GROUP BY event_name, field_name, kind
