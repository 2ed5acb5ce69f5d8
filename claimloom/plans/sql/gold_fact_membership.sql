SELECT sha256(member_id) AS member_key, sha256(payer_list.payer_type) AS payer_key,
    month AS year_month_date, 1 AS member_count
FROM member_months LEFT JOIN payer_list USING (payer_type)
WHERE member_id IS NOT NULL
