WITH codes (dimension, code, payer_id, short_text, long_text) AS (
    SELECT 'diagnosis', diagnosis_code, NULL, short_description, long_description FROM diagnosis_list
    UNION ALL SELECT 'procedure', procedure_code, NULL, short_description, long_description FROM procedure_list
    UNION ALL SELECT 'revenue', revenue_code, NULL, description, NULL FROM revenue_list
    UNION ALL SELECT 'place_of_service', place_of_service_code, NULL, place_of_service_name,
        place_of_service_description FROM place_list
    UNION ALL SELECT 'payer', payer_type, payer_id, NULL, NULL FROM payer_list
)
SELECT dimension, code, sha256(coalesce(code, '')) AS code_key, payer_id, short_text, long_text
FROM codes
