SELECT
    *,
    sum(line_paid) OVER (PARTITION BY service_month ORDER BY lag_months) AS cumulative_paid,
    cumulative_paid / nullif(sum(line_paid) OVER (PARTITION BY service_month), 0) AS completion
FROM (
    SELECT strftime(service_from_date, '%Y-%m') AS service_month,
        date_diff('month', date_trunc('month', service_from_date), date_trunc('month', paid_date)) AS lag_months,
        count(*) AS line_count, sum(line_paid) AS line_paid
    FROM lines JOIN claims USING (claim_id)
    WHERE service_from_date IS NOT NULL AND paid_date IS NOT NULL
    GROUP BY 1, 2
)
