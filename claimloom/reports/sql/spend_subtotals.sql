SELECT grouping(service_year, payer_type, claim_type) AS level, service_year, payer_type, claim_type,
    count(*) AS claims, count(DISTINCT member_id) AS members,
    sum(line_charge) AS line_charge, sum(line_allowed) AS line_allowed, sum(line_paid) AS line_paid
FROM (SELECT * REPLACE (upper(claim_type) AS claim_type), year(service_from_date) AS service_year FROM claim_totals)
GROUP BY CUBE (service_year, payer_type, claim_type)
HAVING count(*) > 0
