WITH sizes AS (
    SELECT run_id, cohort_date, count(DISTINCT user_id) AS cohort_size
    FROM log WHERE is_install GROUP BY ALL
)
SELECT run_id, cohort_date, days_since_install, cohort_size, sum(dollars)::DOUBLE AS revenue,
    (sum(sum(dollars)) OVER so_far)::DOUBLE AS cum_revenue,
    round(10000 * sum(sum(dollars)) OVER so_far / cohort_size) / 10000 AS ltv
FROM log JOIN sizes USING (run_id, cohort_date) WHERE is_purchase GROUP BY 1, 2, 3, 4
WINDOW so_far AS (PARTITION BY run_id, cohort_date ORDER BY days_since_install)
