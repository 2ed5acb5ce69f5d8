WITH links (table_name, column_name, rows_checked, filled, matched, unmatched_values) AS (
    SELECT 'claims_header', 'member_id', count(*), count(r.member_id),
        count(p.member_id), count(DISTINCT r.member_id) FILTER (p.member_id IS NULL)
    FROM header_rows AS r LEFT JOIN member_list AS p USING (member_id)
    UNION ALL
    SELECT 'claims_header', 'rendering_npi', count(*), count(r.rendering_npi),
        count(p.rendering_npi), count(DISTINCT r.rendering_npi) FILTER (p.rendering_npi IS NULL)
    FROM header_rows AS r LEFT JOIN provider_list AS p USING (rendering_npi)
    UNION ALL
    SELECT 'claims_header', 'place_of_service_code', count(*), count(r.place_of_service_code),
        count(p.place_of_service_code), count(DISTINCT r.place_of_service_code) FILTER (p.place_of_service_code IS NULL)
    FROM header_rows AS r LEFT JOIN place_list AS p USING (place_of_service_code)
    UNION ALL
    SELECT 'claims_lines', 'claim_id', count(*), count(r.claim_id),
        count(p.claim_id), count(DISTINCT r.claim_id) FILTER (p.claim_id IS NULL)
    FROM line_rows AS r LEFT JOIN claims AS p USING (claim_id)
    UNION ALL
    SELECT 'claims_lines', 'procedure_code', count(*), count(r.procedure_code),
        count(p.procedure_code), count(DISTINCT r.procedure_code) FILTER (p.procedure_code IS NULL)
    FROM line_rows AS r LEFT JOIN procedure_list AS p USING (procedure_code)
    UNION ALL
    SELECT 'claims_lines', 'revenue_code', count(*), count(r.revenue_code),
        count(p.revenue_code), count(DISTINCT r.revenue_code) FILTER (p.revenue_code IS NULL)
    FROM line_rows AS r LEFT JOIN revenue_list AS p USING (revenue_code)
    UNION ALL
    SELECT 'claims_diagnosis', 'claim_id', count(*), count(r.claim_id),
        count(p.claim_id), count(DISTINCT r.claim_id) FILTER (p.claim_id IS NULL)
    FROM diagnosis_rows AS r LEFT JOIN claims AS p USING (claim_id)
    UNION ALL
    SELECT 'claims_diagnosis', 'diagnosis_code', count(*), count(r.diagnosis_code),
        count(p.diagnosis_code), count(DISTINCT r.diagnosis_code) FILTER (p.diagnosis_code IS NULL)
    FROM diagnosis_rows AS r LEFT JOIN diagnosis_list AS p USING (diagnosis_code)
)
SELECT
    table_name,
    column_name,
    rows_checked,
    rows_checked - filled AS missing_rows,
    filled - matched AS unmatched_rows,
    unmatched_values
FROM links
