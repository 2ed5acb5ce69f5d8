SELECT * EXCLUDE (run_id, ingestion_timestamp), run_id AS bronze_run_id
FROM typed_lines SEMI JOIN latest_load USING (run_id)
WHERE claim_id <> ''
