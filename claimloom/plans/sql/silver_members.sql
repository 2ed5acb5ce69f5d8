SELECT
    trim(COLUMNS(* EXCLUDE (run_id, ingestion_timestamp, source_file))) AS '\0',
    CASE WHEN regexp_full_match(trim(birth_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN abs(DATE '2025-12-31' - try_cast(trim(birth_date) AS DATE)) / 365.25 END AS age
FROM members
