SELECT c.rendering_npi, provider_list.rendering_npi IS NOT NULL AS listed,
    count(*) AS claims, count(DISTINCT member_id) AS members, sum(line_count) AS line_count,
    sum(line_charge) AS line_charge, sum(line_allowed) AS line_allowed, sum(line_paid) AS line_paid,
    count(*) / nullif(count(DISTINCT member_id), 0) AS claims_per_member
FROM claim_totals AS c LEFT JOIN provider_list USING (rendering_npi)
GROUP BY 1, 2
