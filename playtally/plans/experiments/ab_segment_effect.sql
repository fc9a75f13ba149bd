WITH rates AS (
    SELECT run_id, test_name, if(install_source = 'organic', 'organic', 'paid') AS segment, variant,
        count(*) AS users, avg(d1::INT) AS d1_rate, avg(d7::INT) AS d7_rate
    FROM grouped JOIN installed USING (run_id, user_id) GROUP BY ALL
)
SELECT r.*, r.d1_rate - c.d1_rate AS d1_effect, r.d7_rate - c.d7_rate AS d7_effect
FROM rates r
LEFT JOIN (SELECT * FROM rates WHERE variant = 'control') c USING (run_id, test_name, segment)
