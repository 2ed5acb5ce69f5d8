WITH landed (table_name, run_id, ingestion_timestamp) AS (
    SELECT 'members', run_id, ingestion_timestamp FROM members
    UNION ALL SELECT 'providers', run_id, ingestion_timestamp FROM providers
    UNION ALL SELECT 'claims_header', run_id, ingestion_timestamp FROM claims_header
    UNION ALL SELECT 'claims_diagnosis', run_id, ingestion_timestamp FROM claims_diagnosis
    UNION ALL SELECT 'claims_lines', run_id, ingestion_timestamp FROM claims_lines
)
SELECT
    *,
    count(*) OVER (PARTITION BY table_name, run_id) AS batch_rows,
    count(*) OVER (PARTITION BY table_name) AS total_rows,
    count(DISTINCT run_id) OVER (PARTITION BY table_name) AS load_count,
    run_id IS NOT DISTINCT FROM (SELECT run_id FROM latest_load) AS same_as_lines
FROM landed
QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY ingestion_timestamp DESC, run_id DESC) = 1
