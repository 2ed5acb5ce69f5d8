WITH counts (target, rows_read, rows_rejected) AS (
    SELECT 'claims_clean', count(*), count(*) - count(claim_id) FROM line_rows SEMI JOIN latest_load USING (run_id)
    UNION ALL SELECT 'members', count(*), 0 FROM members
    UNION ALL SELECT 'providers', count(*), 0 FROM providers
    UNION ALL SELECT 'claims_header', count(*), 0 FROM claims_header
    UNION ALL SELECT 'claims_diagnosis', count(*), 0 FROM claims_diagnosis
    UNION ALL SELECT 'claims_lines', count(*), 0 FROM claims_lines
    UNION ALL SELECT 'ref_icd10_diagnosis', count(*), 0 FROM ref_icd10_diagnosis
    UNION ALL SELECT 'ref_hcpcs', count(*), 0 FROM ref_hcpcs
    UNION ALL SELECT 'ref_revenue_codes', count(*), 0 FROM ref_revenue_codes
    UNION ALL SELECT 'ref_place_of_service', count(*), 0 FROM ref_place_of_service
)
SELECT target, (SELECT run_id FROM latest_load) AS bronze_run_id, 'SUCCESS' AS status,
    rows_read, rows_read - rows_rejected AS rows_written, rows_rejected
FROM counts
