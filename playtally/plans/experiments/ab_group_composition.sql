SELECT *, count(*) AS users,
    users / sum(users) OVER (PARTITION BY run_id, test_name, attribute, variant) AS share
FROM (
    SELECT run_id, test_name, unnest(['platform', 'country', 'source', 'converted']) AS attribute,
        variant, unnest([platform, country, install_source, paid::VARCHAR]) AS value
    FROM grouped JOIN installed USING (run_id, user_id)
)
GROUP BY 1, 2, 3, 4, 5
