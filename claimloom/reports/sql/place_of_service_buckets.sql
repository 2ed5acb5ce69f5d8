SELECT *, sum(claims) OVER (PARTITION BY bucket) AS bucket_claims
FROM (
    SELECT
        place_of_service_code,
        CASE WHEN place_of_service_code IN ('11', '21', '22', '23', '02', '24', '31')
             THEN place_of_service_code ELSE 'OTHER' END AS bucket,
        nullif(regexp_extract(place_of_service_code, '[0-9]+'), '') AS first_number,
        count(*) AS claims
    FROM claims
    GROUP BY ALL
)
