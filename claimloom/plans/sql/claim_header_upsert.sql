SELECT claim_id, member_id, claim_type, payer_type, service_from_date, place_of_service_code, rendering_npi, run_id,
    first_ingested, ingestion_timestamp AS last_ingested
FROM claims
JOIN (SELECT claim_id, min(ingestion_timestamp) AS first_ingested FROM header_rows GROUP BY 1) USING (claim_id)
