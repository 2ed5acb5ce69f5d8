SELECT
    *,
    denied_lines / billed_lines AS denial_rate,
    sum(denied_lines) OVER payer / sum(billed_lines) OVER payer AS payer_denial_rate
FROM (
    SELECT
        payer_type,
        procedure_code,
        count(*) AS billed_lines,
        count(*) FILTER (line_paid = 0) AS denied_lines,
        count(DISTINCT claim_id) FILTER (line_paid = 0) AS denied_claims,
        sum(line_charge) AS billed_charge,
        coalesce(sum(line_charge) FILTER (line_paid = 0), 0) AS denied_charge
    FROM line_rows JOIN claims USING (claim_id)
    WHERE line_charge > 0 AND line_paid IS NOT NULL
    GROUP BY 1, 2
)
WINDOW payer AS (PARTITION BY payer_type)
