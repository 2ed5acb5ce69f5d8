WITH care AS (
    SELECT * FROM claims WHERE payer_type IS NOT NULL AND member_id IS NOT NULL AND service_from_date <= '2025-12-31'
),
events (payer_type, member_id, day, kind, nights) AS (
    SELECT DISTINCT payer_type, member_id, month, 'month', 0
    FROM member_months
    WHERE payer_type IS NOT NULL AND member_id IS NOT NULL
    UNION ALL
    SELECT payer_type, member_id, service_from_date, 'stay', greatest(service_to_date - service_from_date, 1)
    FROM care
    WHERE claim_type = 'I' AND place_of_service_code = '21' AND service_from_date <= service_to_date
    UNION ALL
    SELECT DISTINCT payer_type, member_id, service_from_date, 'emergency', 0
    FROM care
    WHERE place_of_service_code = '23'
)
SELECT
    payer_type,
    year(day) AS year,
    count(*) FILTER (kind = 'month') AS member_months,
    count(*) FILTER (kind = 'stay') AS admissions,
    sum(nights) AS bed_days,
    count(*) FILTER (kind = 'emergency') AS emergency_visits,
    admissions * 12000 / nullif(member_months, 0) AS admissions_per_1000,
    bed_days * 12000 / nullif(member_months, 0) AS bed_days_per_1000,
    emergency_visits * 12000 / nullif(member_months, 0) AS emergency_visits_per_1000
FROM events
GROUP BY 1, 2
