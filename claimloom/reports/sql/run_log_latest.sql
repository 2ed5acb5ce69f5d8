SELECT layer, row_number() OVER (PARTITION BY layer ORDER BY end_time DESC, run_id, target) AS recency,
    * EXCLUDE (layer)
FROM run_log
QUALIFY recency <= 50
