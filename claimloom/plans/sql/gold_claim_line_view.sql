SELECT
    claim_id AS CLAIM_ID,
    CASE WHEN upper(claim_type) IN ('RX', 'PHARMACY') THEN 1 ELSE 0 END AS IS_RX_CLAIM,
    CAST(strftime(service_from_date, '%Y%m%d') AS INTEGER) AS CLAIM_DATE,
    claim_type AS CLAIM_TYPE,
    service_line_number AS SERVICE_LINE_NUMBER,
    m.member_id AS MEMBER_ID,
    gender AS MEMBER_GENDER,
    CAST(trunc(age) AS INTEGER) AS MEMBER_AGE,
    p.rendering_npi AS RENDERING_NPI,
    p.billing_npi AS BILLING_NPI,
    taxonomies AS TAXONOMIES,
    p.provider_specialty AS PROVIDER_SPECIALTY,
    procedure_list.procedure_code AS PROCEDURE_CODE,
    revenue_list.revenue_code AS REVENUE_CODE,
    place_list.place_of_service_code AS PLACE_OF_SERVICE_CODE,
    place_of_service_name AS PLACE_OF_SERVICE_NAME,
    place_of_service_description AS PLACE_OF_SERVICE_DESCRIPTION,
    line_allowed AS LINE_ALLOWED,
    line_charge AS LINE_CHARGE,
    units AS UNITS,
    line_paid AS LINE_PAID
FROM lines
JOIN claims USING (claim_id)
LEFT JOIN member_list AS m USING (member_id)
LEFT JOIN provider_list AS p USING (rendering_npi)
LEFT JOIN procedure_list USING (procedure_code)
LEFT JOIN revenue_list USING (revenue_code)
LEFT JOIN place_list USING (place_of_service_code)
