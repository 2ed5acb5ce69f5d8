WITH running AS (
    SELECT *, year(service_from_date) AS benefit_year, sum(line_allowed) OVER in_order AS allowed_to_date
    FROM claim_totals
    WHERE line_count > 0 AND member_id IS NOT NULL AND service_from_date IS NOT NULL
    WINDOW in_order AS (
        PARTITION BY member_id, payer_type, year(service_from_date) ORDER BY service_from_date, claim_id
    )
),
shared AS (
    SELECT *, CASE
        WHEN allowed_to_date <= 500 THEN greatest(allowed_to_date, 0)
        ELSE least(round(500 + 0.2 * (allowed_to_date - 500), 2), 3000)
    END AS member_share_to_date
    FROM running
)
SELECT
    claim_id,
    member_id,
    payer_type,
    benefit_year,
    line_allowed AS allowed_amount,
    allowed_to_date,
    member_share_to_date,
    member_share_to_date - lag(member_share_to_date, 1, 0) OVER (
        PARTITION BY member_id, payer_type, benefit_year ORDER BY service_from_date, claim_id
    ) AS member_cost_share,
    allowed_amount - member_cost_share AS plan_paid,
    line_paid AS actual_paid
FROM shared
