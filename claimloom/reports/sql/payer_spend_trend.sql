WITH months AS (
    SELECT payer_type, date_trunc('month', service_from_date) AS month, sum(line_paid) AS line_paid
    FROM claim_totals
    WHERE service_from_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT
    m.payer_type,
    strftime(m.month, '%Y-%m') AS year_month,
    m.line_paid,
    p.line_paid AS prior_month_paid,
    y.line_paid AS prior_year_paid,
    sum(m.line_paid) OVER (PARTITION BY m.payer_type, year(m.month) ORDER BY m.month) AS year_to_date_paid,
    (m.line_paid - y.line_paid) / nullif(y.line_paid, 0) AS yearly_growth
FROM months AS m
LEFT JOIN months AS p ON p.payer_type IS NOT DISTINCT FROM m.payer_type AND p.month = m.month - INTERVAL 1 MONTH
LEFT JOIN months AS y ON y.payer_type IS NOT DISTINCT FROM m.payer_type AND y.month = m.month - INTERVAL 1 YEAR
