SELECT member_id, payer_type, eligibility_start_date, year(eligibility_start_date) AS enroll_year,
    month AS date_id, year(month) AS year, 1 AS member_count
FROM member_months
