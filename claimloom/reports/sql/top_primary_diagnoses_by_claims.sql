WITH spend AS (
    SELECT diagnosis_code, long_description,
        count(*) AS total_rows, count(DISTINCT claim_id) AS claims, sum(line_charge) AS line_charge
    FROM diagnosis_line_pairs JOIN diagnosis_list USING (diagnosis_code)
    WHERE diagnosis_seq = 1
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY claims DESC, diagnosis_code) AS rank, *
FROM spend
QUALIFY rank <= 25
