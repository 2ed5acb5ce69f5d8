WITH readings AS (
    SELECT
        nullif(trim(claim_id), '') AS claim_id,
        nullif(trim(paid_date), '') AS written,
        CASE
            WHEN regexp_full_match(written, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(written, '%Y-%m-%d')
            WHEN regexp_full_match(written, '[0-9]{2}-[0-9]{2}-[0-9]{4}') THEN try_strptime(written, '%d-%m-%Y')
        END AS dashed,
        CASE WHEN regexp_full_match(written, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
             THEN try_strptime(written, '%m/%d/%Y') END AS month_first,
        CASE WHEN regexp_full_match(written, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
             THEN try_strptime(written, '%d/%m/%Y') END AS day_first
    FROM claims_lines
)
SELECT
    billing_npi,
    count(*) AS line_count,
    count(month_first) FILTER (day_first IS NULL) AS month_first_lines,
    count(day_first) FILTER (month_first IS NULL) AS day_first_lines,
    count(*) FILTER (month_first <> day_first) AS ambiguous_lines,
    count(written) FILTER (coalesce(dashed, month_first, day_first) IS NULL) AS unreadable_lines,
    CASE WHEN day_first_lines > month_first_lines THEN ambiguous_lines ELSE 0 END AS likely_misread_lines
FROM readings JOIN claims USING (claim_id)
GROUP BY billing_npi
