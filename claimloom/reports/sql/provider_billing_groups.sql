WITH RECURSIVE named AS (
    SELECT rendering_npi, billing_npi FROM provider_rows UNION SELECT rendering_npi, billing_npi FROM header_rows
),
links (a, b) AS (
    FROM named UNION SELECT billing_npi, rendering_npi FROM named
),
reached (npi, origin) AS (
    SELECT a, a FROM links WHERE a IS NOT NULL
    UNION
    SELECT b, origin FROM reached JOIN links ON a = npi WHERE b > origin
)
SELECT npi, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY 1
