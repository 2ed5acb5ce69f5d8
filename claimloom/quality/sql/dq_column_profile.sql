WITH cells AS (
    SELECT 'members' AS table_name, * FROM members UNPIVOT INCLUDE NULLS
        (value FOR column_name IN (COLUMNS(* EXCLUDE (run_id, ingestion_timestamp, source_file))))
    UNION ALL
    SELECT 'providers', * FROM providers UNPIVOT INCLUDE NULLS
        (value FOR column_name IN (COLUMNS(* EXCLUDE (run_id, ingestion_timestamp, source_file))))
    UNION ALL
    SELECT 'claims_header', * FROM claims_header UNPIVOT INCLUDE NULLS
        (value FOR column_name IN (COLUMNS(* EXCLUDE (run_id, ingestion_timestamp, source_file))))
    UNION ALL
    SELECT 'claims_diagnosis', * FROM claims_diagnosis UNPIVOT INCLUDE NULLS
        (value FOR column_name IN (COLUMNS(* EXCLUDE (run_id, ingestion_timestamp, source_file))))
    UNION ALL
    SELECT 'claims_lines', * FROM claims_lines UNPIVOT INCLUDE NULLS
        (value FOR column_name IN (COLUMNS(* EXCLUDE (run_id, ingestion_timestamp, source_file))))
),
profile AS (
    SELECT
        table_name,
        run_id,
        column_name,
        count(*) FILTER (coalesce(trim(value, ' '), '') = '') AS missing_values,
        count(*) FILTER (trim(value, ' ') <> '' AND trim(value, ' ') <> value) AS padded_values,
        count(*) FILTER (length(value) > 255) AS overlong_values,
        max(length(value)) AS max_length,
        count(*) AS row_count
    FROM cells
    GROUP BY ALL
)
SELECT
    *,
    missing_values / row_count AS missing_share,
    sum(missing_values) OVER others / sum(row_count) OVER others AS usual_missing_share
FROM profile
WINDOW others AS (
    PARTITION BY table_name, column_name ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
)
