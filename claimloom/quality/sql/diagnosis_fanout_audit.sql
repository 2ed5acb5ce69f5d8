WITH inflated AS (
    SELECT claim_id, sum(line_charge) AS fanout_charge, sum(line_paid) AS fanout_paid
    FROM lines LEFT JOIN listed_diagnoses USING (claim_id)
    GROUP BY 1
)
SELECT claim_id, line_count,
    (SELECT count(*) FROM listed_diagnoses AS d WHERE d.claim_id = c.claim_id) AS bridge_rows,
    line_charge, line_paid, fanout_charge, fanout_paid, fanout_charge - line_charge AS overstated_charge
FROM claim_totals AS c JOIN inflated USING (claim_id)
