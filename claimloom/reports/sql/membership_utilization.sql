SELECT *
FROM (SELECT payer_type, year(eligibility_start_date) AS year, count(*) AS membership FROM member_months GROUP BY 1, 2)
JOIN (SELECT payer_type, year, count(DISTINCT member_id) AS utilization FROM claims GROUP BY 1, 2)
    USING (payer_type, year)
