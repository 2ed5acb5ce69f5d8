WITH counts (table_name, bronze_rows, rejected_rows, gold_rows) AS (
    SELECT 'members', count(*), 0, (SELECT count(*) FROM member_list) FROM members
    UNION ALL SELECT 'providers', count(*), 0, (SELECT count(*) FROM provider_list) FROM providers
    UNION ALL SELECT 'claims_header', count(*), 0, count(DISTINCT claim_id) FROM header_rows
    UNION ALL SELECT 'claims_lines', count(*), count(*) - count(claim_id), count(claim_id) FROM line_rows
    UNION ALL SELECT 'claims_diagnosis', count(*), 0,
        (SELECT count(*) FROM listed_diagnoses SEMI JOIN claims USING (claim_id)) FROM claims_diagnosis
)
SELECT table_name, bronze_rows, rejected_rows, bronze_rows - rejected_rows AS silver_rows, gold_rows,
    silver_rows - gold_rows AS difference, CASE WHEN difference = 0 THEN 'MATCH' ELSE 'DIFFERS' END AS status
FROM counts
