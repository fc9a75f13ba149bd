WITH metrics AS (
    SELECT run_id, unnest(map_keys(figures)) AS metric, unnest(map_values(figures)) AS metric_value
    FROM (
        SELECT run_id, MAP {
            'users': count(*)::DOUBLE,
            'revenue': sum(spend)::DOUBLE,
            'arpu': sum(spend) / count(*),
            'conversion_pct': 100 * sum(paid::INT) / count(*),
            'd1_retention': 100 * sum(d1::INT) / nullif(sum(played::INT), 0),
            'd7_retention': 100 * sum(d7::INT) / nullif(sum(played::INT), 0)
        } AS figures
        FROM players GROUP BY 1
    )
)
SELECT m.*, b.metric_value AS baseline_value, m.metric_value - baseline_value AS delta,
    100 * delta / nullif(baseline_value, 0) AS delta_pct
FROM metrics m LEFT JOIN metrics b ON b.metric = m.metric AND b.run_id = 'baseline'
