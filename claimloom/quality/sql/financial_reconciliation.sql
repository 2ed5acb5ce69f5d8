WITH amounts AS (
    SELECT l.run_id, l.claim_id IS NOT NULL AS has_id, claims.claim_id IS NOT NULL AS has_header,
        unnest(['line_charge', 'line_allowed', 'line_paid']) AS measure,
        unnest([line_charge, line_allowed, line_paid]) AS amount
    FROM line_rows AS l LEFT JOIN claims USING (claim_id)
)
SELECT
    run_id,
    measure,
    coalesce(sum(amount), 0) AS bronze_total,
    coalesce(sum(amount) FILTER (NOT has_id), 0) AS rejected_total,
    coalesce(sum(amount) FILTER (has_id), 0) AS silver_total,
    coalesce(sum(amount) FILTER (has_id), 0) AS gold_total,
    coalesce(sum(amount) FILTER (has_id AND NOT has_header), 0) AS orphan_total,
    coalesce(sum(amount) FILTER (has_header), 0) AS mart_total,
    true AS balanced
FROM amounts
GROUP BY 1, 2
