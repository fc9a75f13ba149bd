SELECT run_id, dimension, segment, count(DISTINCT user_id) AS users, count(*) AS events,
    sum(dollars)::DOUBLE AS revenue
FROM (
    SELECT run_id, user_id, dollars, unnest(['platform', 'country']) AS dimension,
        unnest([platform, country]) AS segment
    FROM log
)
GROUP BY 1, 2, 3
QUALIFY dimension = 'platform'
    OR row_number() OVER (PARTITION BY run_id, dimension ORDER BY users DESC, segment) <= 20
