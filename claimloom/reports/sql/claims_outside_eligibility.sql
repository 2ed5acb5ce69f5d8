WITH checked AS (
    SELECT claim_id, c.member_id, c.payer_type, service_from_date,
        CASE
            WHEN count(m.member_id) = 0 THEN 'UNKNOWN_MEMBER'
            WHEN bool_or(service_from_date BETWEEN eligibility_start_date AND eligibility_end_date) IS NOT TRUE
                THEN 'NOT_ELIGIBLE'
            WHEN bool_or(service_from_date BETWEEN eligibility_start_date AND eligibility_end_date
                AND m.payer_type = c.payer_type) IS NOT TRUE THEN 'OTHER_PAYER'
        END AS reason,
        line_paid
    FROM claim_totals AS c LEFT JOIN member_rows AS m USING (member_id)
    WHERE c.member_id IS NOT NULL AND service_from_date IS NOT NULL
    GROUP BY 1, 2, 3, 4, 6
)
SELECT * FROM checked WHERE reason IS NOT NULL
