SELECT
    sha256(l.claim_id || '||' || coalesce(service_line_number, '')) AS claim_fact_line_key,
    sha256(claims.claim_id) AS claim_fact_header_key,
    CAST(strftime(service_from_date, '%Y%m%d') AS INTEGER) AS date_key,
    l.claim_id,
    service_line_number,
    sha256(procedure_list.procedure_code) AS procedure_code_key,
    sha256(revenue_list.revenue_code) AS revenue_code_key,
    coalesce(l.line_charge, 0) AS line_charge,
    coalesce(l.line_allowed, 0) AS line_allowed,
    coalesce(l.line_paid, 0) AS line_paid,
    coalesce(l.units, 0) AS units,
    CAST(l.line_charge IS NULL AS INTEGER) AS line_charge_imputed_flag,
    CAST(l.line_allowed IS NULL AS INTEGER) AS line_allowed_imputed_flag,
    CAST(l.line_paid IS NULL AS INTEGER) AS line_paid_imputed_flag,
    CAST(l.units IS NULL AS INTEGER) AS units_imputed_flag
FROM line_rows AS l
LEFT JOIN claims USING (claim_id)
LEFT JOIN procedure_list USING (procedure_code)
LEFT JOIN revenue_list USING (revenue_code)
WHERE l.claim_id IS NOT NULL
