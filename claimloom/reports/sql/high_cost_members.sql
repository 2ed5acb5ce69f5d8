SELECT service_year, member_id, row_number() OVER costliest AS rank, claims, line_paid,
    sum(line_paid) OVER costliest / nullif(sum(line_paid) OVER (PARTITION BY service_year), 0) AS cumulative_share
FROM (
    SELECT year(service_from_date) AS service_year, member_id, count(*) AS claims, sum(line_paid) AS line_paid
    FROM claim_totals
    WHERE member_id IS NOT NULL AND service_from_date IS NOT NULL
    GROUP BY 1, 2
)
WINDOW costliest AS (PARTITION BY service_year ORDER BY line_paid DESC, member_id)
QUALIFY rank <= ceil(count(*) OVER (PARTITION BY service_year) / 100)
