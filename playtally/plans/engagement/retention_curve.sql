SELECT run_id, age AS day_n, eligible, returned, 100 * returned / eligible AS retention_pct
FROM life_days
