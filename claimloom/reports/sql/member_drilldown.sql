WITH chosen AS (
    SELECT member_id FROM header_rows WHERE member_id IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
),
their_claims AS (
    SELECT claim_id FROM header_rows SEMI JOIN chosen USING (member_id)
),
records (record_type, claim_id, sequence_number, detail, charge, run_id) AS (
    SELECT 'member', NULL, NULL, eligibility_start_date, NULL, run_id
    FROM members WHERE trim(member_id) IN (FROM chosen)
    UNION ALL SELECT 'header', claim_id, NULL, service_from_date, NULL, run_id
    FROM claims_header WHERE trim(member_id) IN (FROM chosen)
    UNION ALL SELECT 'diagnosis', claim_id, diagnosis_seq, diagnosis_code, NULL, run_id
    FROM claims_diagnosis WHERE trim(claim_id) IN (FROM their_claims)
    UNION ALL SELECT 'line', claim_id, service_line_number, procedure_code, trim(line_charge), run_id
    FROM claims_lines WHERE trim(claim_id) IN (FROM their_claims)
)
SELECT
    (FROM chosen) AS member_id,
    record_type,
    nullif(trim(claim_id), '') AS claim_id,
    nullif(trim(sequence_number), '') AS sequence_number,
    nullif(trim(detail), '') AS detail,
    CASE WHEN regexp_full_match(charge, '[+-]?[0-9]+(\.[0-9]*)?') THEN try_cast(charge AS DECIMAL(18, 2)) END
        AS line_charge,
    run_id
FROM records
