WITH bands(from_hour, to_hour, expected_share) AS (
    VALUES (0, 7, 0.05::DOUBLE), (7, 9, 0.15), (9, 12, 0.10), (12, 14, 0.20), (14, 18, 0.10),
        (18, 21, 0.25), (21, 24, 0.15)
)
SELECT run_id, from_hour, to_hour, sessions, sessions / total AS share, expected_share,
    sum((sessions - total * expected_share) ** 2 / (total * expected_share))
        OVER (PARTITION BY run_id) AS chi_square
FROM (
    SELECT run_id, bands.*, count(*) AS total,
        count(*) FILTER (hour(event_timestamp) BETWEEN from_hour AND to_hour - 1) AS sessions
    FROM unique_log, bands WHERE is_session GROUP BY ALL
)
