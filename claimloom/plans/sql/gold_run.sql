SELECT 'dim_payers' AS table_name, count(*) AS row_count FROM payer_list
UNION ALL SELECT 'dim_members', count(*) FROM member_list
UNION ALL SELECT 'dim_providers', count(*) FROM provider_list
UNION ALL SELECT 'dim_diagnosis_codes', count(*) FROM diagnosis_list
UNION ALL SELECT 'dim_procedures_codes', count(*) FROM procedure_list
UNION ALL SELECT 'dim_revenue_codes', count(*) FROM revenue_list
UNION ALL SELECT 'dim_place_of_service', count(*) FROM place_list
UNION ALL SELECT 'dim_date', max(service_from_date) - min(service_from_date) + 1 FROM claims
UNION ALL SELECT 'fact_claim_header', count(*) FROM claims
UNION ALL SELECT 'fact_claim_line', count(*) FROM lines
UNION ALL SELECT 'fact_claim_line_view', count(*) FROM lines SEMI JOIN claims USING (claim_id)
UNION ALL SELECT 'fact_claim_header_view', count(*) FROM claims SEMI JOIN lines USING (claim_id)
UNION ALL SELECT 'bridge_claim_diagnosis', count(*) FROM listed_diagnoses SEMI JOIN claims USING (claim_id)
UNION ALL SELECT 'mart_payer_month', count(*) FROM payer_months
UNION ALL SELECT 'fact_membership', count(member_id) FROM member_months
