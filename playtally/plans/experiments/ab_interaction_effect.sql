WITH cells AS (
    SELECT run_id, a.test_name AS test_a, b.test_name AS test_b, a.variant AS variant_a,
        b.variant AS variant_b, count(*) AS users, avg(d7::INT) AS d7_rate,
        avg(paid::INT) AS conversion_rate
    FROM grouped a JOIN grouped b USING (run_id, user_id) JOIN players USING (run_id, user_id)
    WHERE a.test_name < b.test_name GROUP BY ALL
),
contrasts AS (
    SELECT run_id, test_a, test_b, ab.variant_a, ab.variant_b,
        ab.d7_rate - a.d7_rate - b.d7_rate + c.d7_rate AS on_d7,
        ab.conversion_rate - a.conversion_rate - b.conversion_rate + c.conversion_rate AS on_paying
    FROM cells ab JOIN cells a USING (run_id, test_a, test_b)
    JOIN cells b USING (run_id, test_a, test_b) JOIN cells c USING (run_id, test_a, test_b)
    WHERE ab.variant_a <> 'control' AND ab.variant_b <> 'control'
        AND a.variant_a = ab.variant_a AND a.variant_b = 'control'
        AND b.variant_a = 'control' AND b.variant_b = ab.variant_b
        AND c.variant_a = 'control' AND c.variant_b = 'control'
)
SELECT cells.*, if(abs(on_d7) < 1e-12, 0, on_d7) AS d7_interaction,
    if(abs(on_paying) < 1e-12, 0, on_paying) AS conversion_interaction
FROM cells NATURAL LEFT JOIN contrasts
