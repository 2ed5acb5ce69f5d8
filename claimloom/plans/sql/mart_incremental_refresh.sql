WITH earlier_claims AS (
    SELECT * FROM header_rows
    WHERE ingestion_timestamp < TIMESTAMP '2026-01-01'
    QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY ingestion_timestamp DESC, delivered_claim_id DESC) = 1
),
earlier_mart AS (
    SELECT sha256(payer_list.payer_type), strftime(service_from_date, '%Y-%m'), count(DISTINCT claim_id),
        sum(line_charge), sum(line_allowed), sum(line_paid), sum(line_charge) - sum(line_paid), sum(units)
    FROM lines JOIN earlier_claims USING (claim_id) LEFT JOIN payer_list USING (payer_type)
    WHERE lines.ingestion_timestamp < TIMESTAMP '2026-01-01'
    GROUP BY 1, 2
)
SELECT *, true AS changed FROM (FROM payer_months EXCEPT FROM earlier_mart)
UNION ALL
SELECT *, false FROM (FROM payer_months INTERSECT FROM earlier_mart)
