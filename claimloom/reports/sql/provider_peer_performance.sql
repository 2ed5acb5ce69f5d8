WITH priced AS (
    SELECT provider_specialty, rendering_npi, line_charge,
        units * (sum(line_charge) OVER peers / sum(units) OVER peers) AS expected
    FROM lines JOIN claims USING (claim_id)
    WHERE line_charge > 0 AND units > 0
        AND procedure_code IS NOT NULL AND rendering_npi IS NOT NULL AND provider_specialty IS NOT NULL
    WINDOW peers AS (PARTITION BY provider_specialty, procedure_code)
)
SELECT provider_specialty, rendering_npi, count(*) AS line_count, sum(line_charge) AS line_charge,
    sum(expected) AS expected_charge, sum(line_charge) / sum(expected) AS charge_ratio,
    rank() OVER (PARTITION BY provider_specialty ORDER BY sum(line_charge) DESC) AS charge_rank
FROM priced
GROUP BY 1, 2
