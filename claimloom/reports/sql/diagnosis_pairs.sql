WITH coded AS (
    SELECT claim_id, code, count(*) OVER (PARTITION BY code) AS claims, count(DISTINCT claim_id) OVER () AS n
    FROM (SELECT DISTINCT claim_id, diagnosis_code AS code FROM listed_diagnoses)
)
SELECT a.code AS code_a, b.code AS code_b, count(*) AS claims_both, a.claims AS claims_a, b.claims AS claims_b,
    count(*) * any_value(a.n) / (a.claims * b.claims) AS lift
FROM coded AS a JOIN coded AS b ON a.claim_id = b.claim_id AND a.code < b.code
GROUP BY 1, 2, 4, 5
HAVING count(*) >= 5
