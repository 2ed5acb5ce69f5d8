-- The delivered tables as the jobs understand them: text is trimmed, blank text is null, and values that
-- cannot be read are null.
WITH RECURSIVE
header_rows AS (
    SELECT
        nullif(trim(claim_id), '') AS claim_id,
        nullif(trim(member_id), '') AS member_id,
        nullif(trim(claim_type), '') AS claim_type,
        nullif(trim(payer_type), '') AS payer_type,
        nullif(trim(place_of_service_code), '') AS place_of_service_code,
        nullif(trim(billing_npi), '') AS billing_npi,
        nullif(trim(rendering_npi), '') AS rendering_npi,
        nullif(trim(provider_specialty), '') AS provider_specialty,
        CASE WHEN regexp_full_match(trim(service_from_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_cast(trim(service_from_date) AS DATE) END AS service_from_date,
        CASE WHEN regexp_full_match(trim(service_to_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_cast(trim(service_to_date) AS DATE) END AS service_to_date,
        CASE WHEN regexp_full_match(trim(year), '[+-]?[0-9]+') THEN try_cast(trim(year) AS INTEGER) END AS year,
        claim_id AS delivered_claim_id,
        run_id,
        ingestion_timestamp
    FROM claims_header
),
claims AS (
    SELECT *
    FROM header_rows
    WHERE claim_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY claim_id ORDER BY ingestion_timestamp DESC, delivered_claim_id DESC) = 1
),
-- Lines as silver stores them: blank text stays empty.
typed_lines AS (
    SELECT
        trim(claim_id) AS claim_id,
        trim(service_line_number) AS service_line_number,
        upper(trim(procedure_code)) AS procedure_code,
        CASE WHEN regexp_full_match(trim(units), '[+-]?[0-9]+') THEN try_cast(trim(units) AS INTEGER) END AS units,
        upper(trim(revenue_code)) AS revenue_code,
        CASE WHEN regexp_full_match(trim(line_charge), '[+-]?[0-9]+(\.[0-9]*)?')
             THEN try_cast(trim(line_charge) AS DECIMAL(18, 2)) END AS line_charge,
        CASE WHEN regexp_full_match(trim(line_allowed), '[+-]?[0-9]+(\.[0-9]*)?')
             THEN try_cast(trim(line_allowed) AS DECIMAL(18, 2)) END AS line_allowed,
        CASE WHEN regexp_full_match(trim(line_paid), '[+-]?[0-9]+(\.[0-9]*)?')
             THEN try_cast(trim(line_paid) AS DECIMAL(18, 2)) END AS line_paid,
        CAST(CASE
            WHEN regexp_full_match(trim(paid_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(trim(paid_date), '%Y-%m-%d')
            WHEN regexp_full_match(trim(paid_date), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
                THEN try_strptime(trim(paid_date), ['%m/%d/%Y', '%d/%m/%Y'])
            WHEN regexp_full_match(trim(paid_date), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN try_strptime(trim(paid_date), '%m/%d/%Y')
            WHEN regexp_full_match(trim(paid_date), '[0-9]{2}-[0-9]{2}-[0-9]{4}')
                THEN try_strptime(trim(paid_date), '%d-%m-%Y')
        END AS DATE) AS paid_date,
        run_id,
        ingestion_timestamp
    FROM claims_lines
),
line_rows AS (
    SELECT * REPLACE (
        nullif(claim_id, '') AS claim_id,
        nullif(service_line_number, '') AS service_line_number,
        nullif(procedure_code, '') AS procedure_code,
        nullif(revenue_code, '') AS revenue_code
    )
    FROM typed_lines
),
-- Lines with a claim id, their missing measures set to zero.
lines AS (
    SELECT * REPLACE (
        coalesce(units, 0) AS units,
        coalesce(line_charge, 0) AS line_charge,
        coalesce(line_allowed, 0) AS line_allowed,
        coalesce(line_paid, 0) AS line_paid
    )
    FROM line_rows
    WHERE claim_id IS NOT NULL
),
claim_totals AS (
    SELECT
        claims.*,
        count(lines.claim_id) AS line_count,
        coalesce(sum(units), 0) AS units,
        coalesce(sum(line_charge), 0) AS line_charge,
        coalesce(sum(line_allowed), 0) AS line_allowed,
        coalesce(sum(line_paid), 0) AS line_paid
    FROM claims LEFT JOIN lines USING (claim_id)
    GROUP BY ALL
),
diagnosis_rows AS (
    SELECT
        nullif(trim(claim_id), '') AS claim_id,
        nullif(trim(diagnosis_code), '') AS diagnosis_code,
        CASE WHEN regexp_full_match(trim(diagnosis_seq), '[+-]?[0-9]+')
             THEN try_cast(trim(diagnosis_seq) AS INTEGER) END AS diagnosis_seq
    FROM claims_diagnosis
),
member_rows AS (
    SELECT
        nullif(trim(member_id), '') AS member_id,
        nullif(trim(gender), '') AS gender,
        nullif(trim(state), '') AS state,
        nullif(trim(zip3), '') AS zip3,
        nullif(trim(payer_type), '') AS payer_type,
        CASE WHEN regexp_full_match(trim(birth_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_cast(trim(birth_date) AS DATE) END AS birth_date,
        CASE WHEN regexp_full_match(trim(eligibility_start_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_cast(trim(eligibility_start_date) AS DATE) END AS eligibility_start_date,
        CASE WHEN regexp_full_match(trim(eligibility_end_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_cast(trim(eligibility_end_date) AS DATE) END AS eligibility_end_date,
        ingestion_timestamp
    FROM members
),
member_months AS (
    SELECT *, CAST(date_trunc('month', eligibility_start_date + to_months(k)) AS DATE) AS month
    FROM (
        SELECT *, CAST(unnest(range(date_diff('month', eligibility_start_date, DATE '2026-01-01'))) AS INTEGER) AS k
        FROM member_rows
    )
    WHERE eligibility_start_date + to_months(k) <= eligibility_end_date
),
-- Where entries disagree, the latest describes the id; then the greatest, column by column.
member_list AS (
    SELECT *, abs(DATE '2025-12-31' - birth_date) / 365.25 AS age
    FROM member_rows
    QUALIFY row_number() OVER (
        PARTITION BY member_id
        ORDER BY ingestion_timestamp DESC, gender DESC, birth_date DESC, state DESC, zip3 DESC, payer_type DESC
    ) = 1
),
provider_rows AS (
    SELECT
        nullif(trim(rendering_npi), '') AS rendering_npi,
        nullif(trim(billing_npi), '') AS billing_npi,
        nullif(trim(provider_name), '') AS provider_name,
        nullif(trim(taxonomies), '') AS taxonomies,
        nullif(trim(provider_specialty), '') AS provider_specialty,
        ingestion_timestamp
    FROM providers
),
provider_list AS (
    SELECT *
    FROM provider_rows
    QUALIFY row_number() OVER (
        PARTITION BY rendering_npi
        ORDER BY ingestion_timestamp DESC,
            billing_npi DESC, provider_name DESC, taxonomies DESC, provider_specialty DESC
    ) = 1
),
diagnosis_list AS (
    SELECT DISTINCT ON (1)
        nullif(trim(diagnosis_code), '') AS diagnosis_code,
        nullif(trim(short_description), '') AS short_description,
        nullif(trim(long_description), '') AS long_description
    FROM ref_icd10_diagnosis
    ORDER BY 1, 2 DESC, 3 DESC
),
procedure_list AS (
    SELECT DISTINCT ON (1)
        nullif(trim(hcpc), '') AS procedure_code,
        nullif(trim(long_description), '') AS long_description,
        nullif(trim(short_description), '') AS short_description
    FROM ref_hcpcs
    ORDER BY 1, 2 DESC, 3 DESC
),
revenue_list AS (
    SELECT DISTINCT ON (1)
        nullif(trim(revenue_code), '') AS revenue_code,
        nullif(trim(description), '') AS description
    FROM ref_revenue_codes
    ORDER BY 1, 2 DESC
),
place_list AS (
    SELECT DISTINCT ON (1)
        nullif(trim(place_of_service_code), '') AS place_of_service_code,
        nullif(trim(place_of_service_name), '') AS place_of_service_name,
        nullif(trim(place_of_service_description), '') AS place_of_service_description
    FROM ref_place_of_service
    ORDER BY 1, 2 DESC, 3 DESC
),
payer_list (payer_id, payer_type) AS (
    VALUES (1, 'Medicaid'), (2, 'Commercial'), (3, 'Medicare'), (4, 'Unspecified'), (5, 'Medicare Supplement')
),
listed_diagnoses AS (
    SELECT * FROM diagnosis_rows SEMI JOIN diagnosis_list USING (diagnosis_code) WHERE claim_id IS NOT NULL
),
-- Every listed diagnosis row of a claim beside each of its lines, as the dashboards join them.
diagnosis_line_pairs AS (
    SELECT claim_id, diagnosis_code, diagnosis_seq, rendering_npi, procedure_code, line_charge
    FROM listed_diagnoses JOIN claims USING (claim_id) JOIN lines USING (claim_id)
),
payer_months AS (
    SELECT
        sha256(payer_list.payer_type) AS payer_key,
        strftime(service_from_date, '%Y-%m') AS year_month,
        count(DISTINCT claim_id) AS claims_cnt,
        sum(line_charge) AS billed_amount,
        sum(line_allowed) AS line_allowed,
        sum(line_paid) AS paid_amount,
        sum(line_charge) - sum(line_paid) AS unpaid_amount,
        sum(units) AS units
    FROM lines JOIN claims USING (claim_id) LEFT JOIN payer_list USING (payer_type)
    GROUP BY ALL
),
latest_load AS (
    SELECT run_id FROM claims_lines ORDER BY ingestion_timestamp DESC, run_id DESC LIMIT 1
)