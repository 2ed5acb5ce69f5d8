SELECT lines.procedure_code, procedure_list.procedure_code IS NOT NULL AS listed, count(*) AS line_count,
    count(DISTINCT claim_id) AS claims, count(DISTINCT member_id) AS members, sum(units) AS units,
    sum(line_charge) AS line_charge, sum(line_allowed) AS line_allowed, sum(line_paid) AS line_paid
FROM lines JOIN claims USING (claim_id) LEFT JOIN procedure_list USING (procedure_code)
GROUP BY 1, 2
