SELECT payer_type, count(*) AS claims, count(DISTINCT member_id) AS members,
    sum(line_charge) AS line_charge, sum(line_allowed) AS line_allowed, sum(line_paid) AS line_paid,
    count(*) / sum(count(*)) OVER () AS claim_share,
    sum(line_paid) / nullif(sum(sum(line_paid)) OVER (), 0) AS paid_share,
    sum(line_paid) / nullif(sum(line_charge), 0) AS paid_to_charge
FROM claim_totals
GROUP BY 1
