WITH items AS (
    SELECT 'provider' AS subject, sha256(rendering_npi) AS item, claim_id, line_charge
    FROM diagnosis_line_pairs SEMI JOIN provider_list USING (rendering_npi)
    UNION ALL
    SELECT 'procedure', procedure_code, claim_id, line_charge
    FROM diagnosis_line_pairs SEMI JOIN procedure_list USING (procedure_code)
    UNION ALL
    SELECT 'diagnosis', diagnosis_code, claim_id, line_charge FROM diagnosis_line_pairs
    UNION ALL
    SELECT 'primary', diagnosis_code, claim_id, line_charge FROM diagnosis_line_pairs WHERE diagnosis_seq = 1
),
spend AS (
    SELECT subject, item, count(*) AS total_rows, count(DISTINCT claim_id) AS claims, sum(line_charge) AS line_charge
    FROM items
    GROUP BY ALL
),
rankings (subject, measure, places) AS (
    VALUES ('provider', 'charge', 5), ('procedure', 'charge', 5), ('diagnosis', 'charge', 5), ('primary', 'charge', 5),
        ('procedure', 'average', 5), ('diagnosis', 'average', 5), ('primary', 'claims', 25)
)
SELECT
    subject || '_' || measure AS ranking,
    row_number() OVER (
        PARTITION BY subject, measure
        ORDER BY CASE measure
            WHEN 'charge' THEN line_charge WHEN 'average' THEN line_charge * 100 / claims ELSE claims
        END DESC, item
    ) AS rank,
    item,
    total_rows,
    claims,
    line_charge,
    line_charge / claims AS average_line_charge
FROM spend JOIN rankings USING (subject)
QUALIFY rank <= places
