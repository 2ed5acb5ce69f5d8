WITH RECURSIVE visits AS (
    SELECT rendering_npi AS target,
        lag(rendering_npi) OVER (PARTITION BY member_id ORDER BY service_from_date, claim_id) AS source
    FROM claims
    WHERE member_id IS NOT NULL AND rendering_npi IS NOT NULL AND service_from_date IS NOT NULL
),
moves AS (
    FROM visits WHERE source <> target
),
nodes AS (
    SELECT npi, count(*) OVER () AS n,
        (SELECT count(*) FROM moves WHERE target = npi) AS moves_in,
        (SELECT count(*) FROM moves WHERE source = npi) AS moves_out
    FROM (SELECT DISTINCT target AS npi FROM visits)
),
scores (iteration, npi, score) AS (
    SELECT 0, npi, CAST(1 AS DOUBLE) / n FROM nodes
    UNION ALL
    SELECT iteration + 1, npi, 0.15 / n + 0.85 * (coalesce(received, 0) + sum(stranded) OVER () / n)
    FROM (SELECT *, CASE WHEN moves_out = 0 THEN score ELSE 0 END AS stranded FROM scores JOIN nodes USING (npi))
    LEFT JOIN (
        SELECT target AS npi, sum(score / moves_out) AS received
        FROM scores JOIN nodes USING (npi) JOIN moves ON source = npi
        GROUP BY 1
    ) USING (npi)
    WHERE iteration < 20
)
SELECT npi AS rendering_npi, moves_in, moves_out, score
FROM scores JOIN nodes USING (npi)
WHERE iteration = 20
