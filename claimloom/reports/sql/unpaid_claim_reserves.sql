WITH payments AS (
    SELECT
        payer_list.payer_type,
        strftime(service_from_date, '%Y-%m') AS service_month,
        date_diff('month', service_from_date, DATE '2025-12-31') AS months_developed,
        coalesce(paid_date, CAST(lines.ingestion_timestamp AS DATE)) AS paid_on,
        date_diff('month', service_from_date, paid_on) AS lag,
        line_paid
    FROM lines JOIN claims USING (claim_id) LEFT JOIN payer_list USING (payer_type)
    WHERE paid_on <= DATE '2025-12-31' AND service_from_date <= DATE '2025-12-31'
),
ages AS (
    SELECT
        payer_type,
        age,
        sum(line_paid) FILTER (lag <= age) AS paid_after,
        sum(line_paid) FILTER (lag < age) AS paid_before
    FROM (SELECT *, unnest(range(1, months_developed + 1)) AS age FROM payments)
    GROUP BY ALL
),
months AS (
    SELECT payer_type, service_month, months_developed, sum(line_paid) AS paid_to_date FROM payments GROUP BY ALL
),
projected AS (
    SELECT *, (
        SELECT coalesce(product(CAST(paid_after AS DOUBLE) / CAST(paid_before AS DOUBLE)), 1)
        FROM ages
        WHERE ages.payer_type IS NOT DISTINCT FROM months.payer_type
            AND age > months_developed AND paid_after > 0 AND paid_before > 0
    ) AS growth
    FROM months
)
SELECT * EXCLUDE (growth), 1 / growth AS completion, paid_to_date * (growth - 1) AS reserve
FROM projected
