SELECT claim_id, service_line_number, procedure_code, line_charge, line_allowed, line_paid,
    ingestion_timestamp AS last_ingested
FROM line_rows
WHERE claim_id IS NOT NULL AND service_line_number IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY claim_id, service_line_number
    ORDER BY ingestion_timestamp DESC, line_charge DESC, line_allowed DESC, line_paid DESC, procedure_code DESC
) = 1
