WITH coded AS (
    SELECT claim_id, diagnosis_code, bool_or(diagnosis_seq = 1) AS is_primary,
        count(*) OVER (PARTITION BY claim_id) AS codes
    FROM listed_diagnoses
    GROUP BY 1, 2
)
SELECT diagnosis_code, count(*) AS claims, count(DISTINCT member_id) AS members,
    count(*) FILTER (is_primary) AS primary_claims, sum(line_paid) AS line_paid,
    sum(sign(line_paid) * ((CAST(abs(line_paid) * 200 AS HUGEINT) + codes) // (2 * codes)))::DECIMAL(36, 0) * 0.01
        AS allocated_paid
FROM coded JOIN claim_totals USING (claim_id)
GROUP BY 1
