WITH superseded AS (
    SELECT *
    FROM line_rows
    WHERE service_line_number IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY claim_id, service_line_number
        ORDER BY ingestion_timestamp DESC, line_charge DESC, line_allowed DESC, line_paid DESC
    ) > 1
)
SELECT
    payer_list.payer_type,
    strftime(service_from_date, '%Y-%m') AS year_month,
    count(DISTINCT claim_id) AS claims,
    count(*) AS surplus_rows,
    coalesce(sum(line_charge), 0) AS overcounted_charge,
    coalesce(sum(line_paid), 0) AS overcounted_paid
FROM superseded JOIN claims USING (claim_id) LEFT JOIN payer_list USING (payer_type)
GROUP BY ALL
