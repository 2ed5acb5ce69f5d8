SELECT
    claim_id,
    member_id,
    rendering_npi,
    service_from_date,
    procedure_code,
    min(claim_id) OVER service AS first_claim_id,
    count(*) OVER service AS claims,
    line_paid
FROM (
    SELECT claim_id, member_id, rendering_npi, service_from_date, procedure_code, sum(line_paid) AS line_paid
    FROM lines JOIN claims USING (claim_id)
    WHERE member_id IS NOT NULL AND rendering_npi IS NOT NULL
        AND service_from_date IS NOT NULL AND procedure_code IS NOT NULL
    GROUP BY ALL
)
WHERE line_paid > 0
WINDOW service AS (PARTITION BY member_id, rendering_npi, service_from_date, procedure_code)
QUALIFY claim_id <> first_claim_id
