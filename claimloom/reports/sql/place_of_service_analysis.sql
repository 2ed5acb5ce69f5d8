SELECT place_list.place_of_service_code, upper(claim_type) AS claim_type, place_of_service_name,
    count(*) AS claims, count(DISTINCT member_id) AS members,
    sum(line_charge) AS line_charge, sum(line_allowed) AS line_allowed, sum(line_paid) AS line_paid,
    sum(line_paid) / count(*) AS paid_per_claim
FROM claim_totals LEFT JOIN place_list USING (place_of_service_code)
GROUP BY 1, 2, 3
