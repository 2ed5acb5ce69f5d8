SELECT
    trim(claim_id) AS claim_id,
    trim(member_id) AS member_id,
    trim(claim_type) AS claim_type,
    trim(payer_type) AS payer_type,
    trim(service_from_date) AS service_from_date,
    upper(trim(place_of_service_code)) AS place_of_service_code,
    run_id AS bronze_run_id,
    CASE WHEN '' IN (coalesce(trim(claim_id), ''), coalesce(trim(member_id), '')) THEN 'MISSING_REQUIRED_KEY' END
        AS reject_reason
FROM claims_header
