WITH per_load AS (
    SELECT DISTINCT ON (rendering_npi, ingestion_timestamp)
        *, [billing_npi, provider_name, taxonomies, provider_specialty] AS entry
    FROM provider_rows
    WHERE rendering_npi IS NOT NULL
    ORDER BY rendering_npi, ingestion_timestamp,
        billing_npi DESC, provider_name DESC, taxonomies DESC, provider_specialty DESC
),
changes AS (
    SELECT *
    FROM per_load
    QUALIFY entry IS DISTINCT FROM lag(entry) OVER (PARTITION BY rendering_npi ORDER BY ingestion_timestamp)
)
SELECT
    rendering_npi,
    sha256(rendering_npi) AS provider_key,
    row_number() OVER in_order AS version,
    ingestion_timestamp AS valid_from,
    lead(ingestion_timestamp) OVER in_order AS valid_to,
    billing_npi,
    provider_name,
    taxonomies,
    provider_specialty
FROM changes
WINDOW in_order AS (PARTITION BY rendering_npi ORDER BY ingestion_timestamp)
