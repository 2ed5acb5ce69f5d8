WITH written AS (
    SELECT run_id, unnest(['line_charge', 'line_allowed', 'line_paid', 'units']) AS measure,
        nullif(trim(unnest([line_charge, line_allowed, line_paid, units])), '') AS text
    FROM claims_lines
    WHERE trim(claim_id) <> ''
)
SELECT
    run_id,
    measure,
    count(*) AS line_count,
    count(*) - count(text) AS missing_values,
    count(text) FILTER (NOT CASE measure
        WHEN 'units' THEN regexp_full_match(text, '[+-]?[0-9]+') AND try_cast(text AS INTEGER) IS NOT NULL
        ELSE regexp_full_match(text, '[+-]?[0-9]+(\.[0-9]*)?') AND try_cast(text AS DECIMAL(18, 2)) IS NOT NULL
    END) AS unreadable_values,
    missing_values + unreadable_values AS imputed_values,
    imputed_values / line_count AS imputed_share
FROM written
GROUP BY 1, 2
