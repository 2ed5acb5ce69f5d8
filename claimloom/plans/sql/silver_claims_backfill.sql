SELECT * EXCLUDE (run_id, ingestion_timestamp), run_id AS bronze_run_id
FROM typed_lines
WHERE claim_id <> ''
