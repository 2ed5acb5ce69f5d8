WITH conditions AS (
    SELECT claim_id, left(min(diagnosis_code), 3) AS category FROM listed_diagnoses WHERE diagnosis_seq = 1 GROUP BY ALL
),
care AS (
    SELECT
        member_id,
        category,
        service_from_date AS first_day,
        greatest(service_from_date, service_to_date) AS last_day,
        line_paid
    FROM claim_totals JOIN conditions USING (claim_id)
    WHERE member_id IS NOT NULL AND service_from_date IS NOT NULL
),
gaps AS (
    SELECT *, first_day - max(last_day) OVER earlier - 1 AS gap
    FROM care
    WINDOW earlier AS (
        PARTITION BY member_id, category ORDER BY first_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
),
numbered AS (
    SELECT *, 1 + count(*) FILTER (gap > 30) OVER (PARTITION BY member_id, category ORDER BY first_day) AS episode
    FROM gaps
)
SELECT
    member_id,
    category,
    episode,
    min(first_day) AS first_day,
    max(last_day) AS last_day,
    count(*) AS claims,
    sum(line_paid) AS line_paid
FROM numbered
GROUP BY member_id, category, episode
