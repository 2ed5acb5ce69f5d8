SELECT member_id, sha256(coalesce(member_id, '')) AS member_key, gender, birth_date, age, state, zip3, payer_type
FROM member_list
