WITH stays AS (
    SELECT claim_id, member_id, service_from_date, service_to_date
    FROM claims
    WHERE claim_type = 'I' AND place_of_service_code = '21'
        AND member_id IS NOT NULL AND service_from_date <= service_to_date
)
SELECT s.*, n.claim_id AS next_claim_id, n.service_from_date - s.service_to_date AS days_to_next,
    coalesce(days_to_next <= 30, false) AS readmitted
FROM stays AS s LEFT JOIN stays AS n ON n.member_id = s.member_id AND n.service_from_date > s.service_to_date
QUALIFY row_number() OVER (PARTITION BY s.claim_id ORDER BY n.service_from_date, n.claim_id) = 1
