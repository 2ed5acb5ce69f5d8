SELECT
    claim_id,
    sha256(claim_id) AS claim_fact_header_key,
    sha256(payer_list.payer_type) AS payer_key,
    sha256(member_list.member_id) AS member_key,
    sha256(provider_list.rendering_npi) AS provider_key,
    sha256(place_list.place_of_service_code) AS place_of_service_key,
    CAST(strftime(service_from_date, '%Y%m%d') AS INTEGER) AS date_key,
    service_from_date,
    service_to_date,
    CASE WHEN upper(claim_type) IN ('RX', 'PHARMACY') THEN 1 ELSE 0 END AS is_rx_claim,
    claim_type
FROM claims
LEFT JOIN payer_list USING (payer_type)
LEFT JOIN member_list USING (member_id)
LEFT JOIN provider_list USING (rendering_npi)
LEFT JOIN place_list USING (place_of_service_code)
