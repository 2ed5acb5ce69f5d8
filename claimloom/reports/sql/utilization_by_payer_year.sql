SELECT payer_type, year, count(*) AS claims, count(DISTINCT member_id) AS utilization
FROM claims
WHERE payer_type IS NOT NULL AND year IS NOT NULL
GROUP BY 1, 2
