WITH versions AS (
    SELECT DISTINCT ON (claim_id, service_line_number, ingestion_timestamp) *
    FROM line_rows
    WHERE service_line_number IS NOT NULL AND line_charge > 0 AND line_paid IS NOT NULL
    ORDER BY claim_id, service_line_number, ingestion_timestamp, line_paid DESC, line_charge DESC
),
denials AS (
    SELECT
        claim_id,
        line_charge,
        CAST(ingestion_timestamp AS DATE) AS denied_on,
        last_value(line_paid) OVER onwards AS last_paid,
        min(CAST(ingestion_timestamp AS DATE)) FILTER (line_paid > 0) OVER onwards AS paid_on
    FROM versions
    WINDOW onwards AS (
        PARTITION BY claim_id, service_line_number
        ORDER BY ingestion_timestamp ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING
    )
    QUALIFY ingestion_timestamp
        = min(ingestion_timestamp) FILTER (line_paid = 0) OVER (PARTITION BY claim_id, service_line_number)
)
SELECT
    payer_type,
    strftime(denied_on, '%Y-%m') AS denial_month,
    count(*) AS denied_lines,
    sum(line_charge) AS denied_charge,
    count(*) FILTER (last_paid > 0) AS overturned_lines,
    coalesce(sum(last_paid) FILTER (last_paid > 0), 0) AS recovered_paid,
    overturned_lines / denied_lines AS overturn_rate,
    avg(paid_on - denied_on) FILTER (last_paid > 0) AS mean_days_to_overturn
FROM denials JOIN claims USING (claim_id)
GROUP BY payer_type, denial_month
