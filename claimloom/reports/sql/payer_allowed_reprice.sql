SELECT
    claim_id,
    service_line_number,
    payer_type,
    CASE payer_type WHEN 'Medicaid' THEN 0.60 WHEN 'Medicare' THEN 0.75 WHEN 'Commercial' THEN 0.85
        WHEN 'Medicare Supplement' THEN 0.80 WHEN 'Unspecified' THEN 0.65 ELSE 0.70 END AS factor,
    line_charge,
    line_allowed,
    round(CAST(line_charge AS DECIMAL(28, 2)) * factor, 2) AS repriced_allowed,
    line_allowed - repriced_allowed AS allowed_difference
FROM line_rows JOIN claims USING (claim_id)
