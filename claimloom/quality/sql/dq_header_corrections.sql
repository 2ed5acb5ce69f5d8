WITH per_load AS (
    SELECT DISTINCT ON (claim_id, ingestion_timestamp)
        * REPLACE (service_from_date::VARCHAR AS service_from_date, service_to_date::VARCHAR AS service_to_date)
    FROM header_rows
    WHERE claim_id IS NOT NULL
    ORDER BY claim_id, ingestion_timestamp, delivered_claim_id DESC
),
resent AS (
    SELECT run_id, column_name, value IS DISTINCT FROM lag(value) OVER versions AS changed
    FROM per_load UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        member_id, claim_type, payer_type, service_from_date, service_to_date, place_of_service_code, rendering_npi
    ))
    WINDOW versions AS (PARTITION BY claim_id, column_name ORDER BY ingestion_timestamp)
    QUALIFY row_number() OVER versions > 1
)
SELECT run_id, column_name, count(*) AS resent_claims, count(*) FILTER (changed) AS changed_claims
FROM resent
GROUP BY ALL
