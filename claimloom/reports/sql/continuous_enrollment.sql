WITH spans AS (
    SELECT
        member_id,
        payer_type,
        eligibility_start_date AS first_day,
        least(eligibility_end_date, DATE '2025-12-31') AS last_day
    FROM member_rows
    WHERE member_id IS NOT NULL AND eligibility_end_date IS NOT NULL AND first_day <= last_day
),
gaps AS (
    SELECT *, first_day - max(last_day) OVER earlier - 1 AS gap
    FROM spans
    WINDOW earlier AS (
        PARTITION BY member_id, payer_type ORDER BY first_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
),
numbered AS (
    SELECT *, 1 + count(*) FILTER (gap > 0) OVER (PARTITION BY member_id, payer_type ORDER BY first_day) AS period
    FROM gaps
)
SELECT
    member_id,
    payer_type,
    period,
    min(first_day) AS first_day,
    max(last_day) AS last_day,
    max(last_day) - min(first_day) + 1 AS days,
    count(*) AS spans,
    max(gap) FILTER (gap > 0) AS gap_days
FROM numbered
GROUP BY member_id, payer_type, period
