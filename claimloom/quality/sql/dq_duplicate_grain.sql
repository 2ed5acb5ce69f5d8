WITH keys (table_name, claim_id, service_line_number, run_id) AS (
    SELECT 'claims_header', claim_id, NULL, run_id FROM header_rows
    UNION ALL SELECT 'claims_lines', claim_id, service_line_number, run_id FROM line_rows
)
SELECT table_name, claim_id, service_line_number, 'DUPLICATE_GRAIN' AS issue_type,
    count(*) AS row_count, count(DISTINCT run_id) AS load_count
FROM keys
WHERE claim_id IS NOT NULL
GROUP BY 1, 2, 3
HAVING count(*) > 1
