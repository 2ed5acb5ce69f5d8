WITH aged AS (
    SELECT *, trunc(abs(service_from_date - birth_date) / 365.25) AS age
    FROM claim_totals
    LEFT JOIN (SELECT member_id, min(birth_date) AS birth_date, min(upper(gender)) AS gender FROM member_rows GROUP BY 1)
        USING (member_id)
)
SELECT
    CASE WHEN age <= 17 THEN '0-17' WHEN age <= 34 THEN '18-34' WHEN age <= 49 THEN '35-49'
         WHEN age <= 64 THEN '50-64' WHEN age > 64 THEN '65+' END AS age_band,
    gender, count(*) AS claims, count(DISTINCT member_id) AS members,
    sum(line_paid) AS line_paid, sum(line_paid) / count(*) AS paid_per_claim
FROM aged
GROUP BY 1, 2
