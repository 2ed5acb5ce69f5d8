WITH spend AS (
    SELECT procedure_code, short_description,
        count(*) AS total_rows, count(DISTINCT claim_id) AS claims, sum(line_charge) AS line_charge
    FROM diagnosis_line_pairs JOIN procedure_list USING (procedure_code)
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY line_charge * 100 / claims DESC, procedure_code) AS rank, *,
    line_charge / claims AS average_line_charge
FROM spend
QUALIFY rank <= 5
