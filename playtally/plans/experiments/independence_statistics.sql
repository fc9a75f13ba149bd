WITH facts AS (
    SELECT run_id, test_name, variant,
        unnest(['platform', 'country', 'source', 'converted']) AS attribute,
        unnest([platform, country, install_source, paid::VARCHAR]) AS value
    FROM grouped JOIN installed USING (run_id, user_id)
),
cells AS (
    SELECT *, coalesce(found, 0) AS observed, in_variant * in_value / total AS expected
    FROM (SELECT * EXCLUDE (variant, value), count(*) AS total FROM facts GROUP BY ALL)
    NATURAL JOIN (SELECT * EXCLUDE (value), count(*) AS in_variant FROM facts GROUP BY ALL)
    NATURAL JOIN (SELECT * EXCLUDE (variant), count(*) AS in_value FROM facts GROUP BY ALL)
    NATURAL LEFT JOIN (SELECT *, count(*) AS found FROM facts GROUP BY ALL)
)
SELECT run_id, test_name, attribute, total AS users,
    ((count(DISTINCT variant) - 1) * (count(DISTINCT value) - 1))::INT AS dof,
    if(dof > 0, sum((observed - expected) ** 2 / expected), NULL) AS chi_square
FROM cells GROUP BY 1, 2, 3, 4
