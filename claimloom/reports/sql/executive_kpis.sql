SELECT
    count(*) AS total_claims,
    count(DISTINCT member_id) AS total_members,
    coalesce(sum(line_charge), 0) AS total_charges,
    coalesce(sum(line_allowed), 0) AS total_allowed,
    coalesce(sum(line_paid), 0) AS total_paid,
    total_claims / nullif(total_members, 0) AS claims_per_member
FROM claim_totals
