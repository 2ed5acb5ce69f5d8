SELECT
    sha256(claim_id) AS claim_fact_header_key,
    CAST(strftime(service_from_date, '%Y%m%d') AS INTEGER) AS date_key,
    sha256(diagnosis_code) AS diagnosis_code_key,
    diagnosis_seq
FROM listed_diagnoses JOIN claims USING (claim_id)
