SELECT diagnosis_code, procedure_code, count(*) AS lines_estimate, sum(count(*)) OVER () AS total_occurrences
FROM lines JOIN (SELECT DISTINCT claim_id, diagnosis_code FROM diagnosis_rows WHERE diagnosis_seq = 1) USING (claim_id)
WHERE diagnosis_code IS NOT NULL AND procedure_code IS NOT NULL
GROUP BY 1, 2
QUALIFY lines_estimate * 1000 >= total_occurrences
