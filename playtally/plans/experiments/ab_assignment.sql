WITH shares AS (
    SELECT *, weight / nullif(sum(weight) OVER (PARTITION BY test_name), 0) AS share
    FROM ab_variants WHERE enabled
),
edges AS (
    SELECT test_name, variant, sum(share) OVER listed AS edge, row_number() OVER listed AS place
    FROM shares WINDOW listed AS (PARTITION BY test_name ORDER BY ordinal, variant)
),
hashed AS (
    SELECT *, md5(concat_ws(':', ab_salt, test_name, user_id)) AS digest,
        (((('0x' || digest[:16])::UBIGINT % 10000)::HUGEINT * (1::HUGEINT << 64)
            + ('0x' || digest[17:])::UBIGINT) % 10000)::INT AS bucket
    FROM players JOIN run_settings USING (run_id), edges
),
chosen AS (
    SELECT run_id, user_id, test_name, bucket,
        coalesce(arg_min(variant, place) FILTER (edge > bucket / 10000), arg_max(variant, place))
            AS variant
    FROM hashed GROUP BY 1, 2, 3, 4
)
SELECT chosen.*, count(logged.variant) AS logged_events,
    count(*) FILTER (logged.variant <> chosen.variant) AS mismatched_events
FROM chosen JOIN unique_log USING (run_id, user_id)
LEFT JOIN assignments logged USING (ab_tests, test_name) GROUP BY ALL
