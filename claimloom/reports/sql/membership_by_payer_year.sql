SELECT payer_type, enroll_year, count(member_id) AS enrollments, sum(months) AS membership
FROM (
    SELECT payer_type, year(eligibility_start_date) AS enroll_year, member_id, 0 AS months FROM member_rows
    UNION ALL SELECT payer_type, year(eligibility_start_date), NULL, 1 FROM member_months
)
WHERE payer_type IS NOT NULL AND enroll_year IS NOT NULL
GROUP BY 1, 2
