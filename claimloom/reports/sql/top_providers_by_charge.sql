WITH spend AS (
    SELECT sha256(rendering_npi) AS provider_key,
        count(*) AS total_rows, count(DISTINCT claim_id) AS claims, sum(line_charge) AS line_charge
    FROM diagnosis_line_pairs JOIN provider_list USING (rendering_npi)
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY line_charge DESC, provider_key) AS rank, *,
    line_charge / claims AS average_line_charge
FROM spend
QUALIFY rank <= 5
