SELECT
    job_name,
    layer,
    target,
    count(*) AS step_count,
    count(*) FILTER (status = 'FAILED') AS failed_steps,
    coalesce(sum(rows_written) FILTER (status = 'SUCCESS'), 0) AS rows_written,
    coalesce(sum(rows_rejected) FILTER (status = 'SUCCESS'), 0) AS rows_rejected,
    avg(duration_seconds) FILTER (status = 'SUCCESS') AS avg_seconds,
    max(end_time) FILTER (status = 'SUCCESS') AS last_success,
    first(run_id ORDER BY end_time DESC, run_id DESC) AS last_run_id,
    first(status ORDER BY end_time DESC, run_id DESC) AS last_status,
    last_status = 'FAILED' AS needs_rerun
FROM run_log
GROUP BY 1, 2, 3
