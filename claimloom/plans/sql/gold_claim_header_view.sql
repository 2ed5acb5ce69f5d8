SELECT
    claim_id AS CLAIM_ID,
    CAST(strftime(service_from_date, '%Y%m%d') AS INTEGER) AS DATE_KEY,
    service_from_date AS CLAIM_DATE,
    claim_type AS CLAIM_TYPE,
    m.member_id AS MEMBER_ID,
    gender AS MEMBER_GENDER,
    CAST(trunc(age) AS INTEGER) AS MEMBER_AGE,
    payer_list.payer_type AS PAYER_TYPE,
    p.rendering_npi AS RENDERING_NPI,
    p.billing_npi AS BILLING_NPI,
    taxonomies AS TAXONOMIES,
    p.provider_specialty AS PROVIDER_SPECIALTY,
    place_list.place_of_service_code AS PLACE_OF_SERVICE_CODE,
    place_of_service_name AS PLACE_OF_SERVICE_NAME,
    place_of_service_description AS PLACE_OF_SERVICE_DESCRIPTION,
    line_allowed AS LINE_ALLOWED,
    line_charge AS LINE_CHARGE,
    units AS UNITS,
    line_paid AS LINE_PAID
FROM claim_totals
LEFT JOIN payer_list USING (payer_type)
LEFT JOIN member_list AS m USING (member_id)
LEFT JOIN provider_list AS p USING (rendering_npi)
LEFT JOIN place_list USING (place_of_service_code)
WHERE line_count > 0
