SELECT * EXCLUDE (run_id, ingestion_timestamp), run_id AS bronze_run_id, 'MISSING_REQUIRED_KEY' AS reject_reason
FROM typed_lines
WHERE coalesce(claim_id, '') = ''
