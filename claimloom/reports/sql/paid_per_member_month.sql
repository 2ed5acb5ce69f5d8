WITH enrolled AS (
    SELECT payer_type, strftime(month, '%Y-%m') AS year_month, count(DISTINCT member_id) AS enrolled_members
    FROM member_months
    WHERE member_id IS NOT NULL
    GROUP BY 1, 2
),
served AS (
    SELECT payer_type, strftime(service_from_date, '%Y-%m') AS year_month, count(*) AS served_claims,
        sum(line_paid) AS paid
    FROM claim_totals
    GROUP BY 1, 2
)
SELECT payer_type, year_month, coalesce(enrolled_members, 0) AS members, coalesce(served_claims, 0) AS claims,
    coalesce(paid, 0) AS line_paid, line_paid / enrolled_members AS paid_per_member,
    1000 * claims / enrolled_members AS claims_per_1000
FROM enrolled FULL JOIN served USING (payer_type, year_month)
WHERE payer_type IS NOT NULL AND year_month IS NOT NULL
