WITH climbers AS (SELECT run_id, user_id, count(*) FILTER (is_purchase) AS purchases FROM unique_log GROUP BY ALL),
steps AS (SELECT run_id, unnest(range(1, max(purchases) + 1)) AS step FROM climbers GROUP BY run_id)
SELECT run_id, step::INT AS purchase_number, count(*) FILTER (purchases >= step) AS buyers,
    buyers / count(*) FILTER (purchases >= step - 1) AS conversion
FROM climbers JOIN steps USING (run_id)
GROUP BY 1, 2
