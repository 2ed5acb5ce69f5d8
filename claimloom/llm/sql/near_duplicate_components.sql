WITH RECURSIVE split AS (
    SELECT
        doc_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
),
shingled AS MATERIALIZED (
    SELECT
        row_number() OVER () AS place,
        doc_id,
        list_distinct([
            array_to_string(words[i + 1:i + 5], ' ') FOR i IN range(greatest(len(words) - 4, least(len(words), 1)))
        ]) AS shingles
    FROM split
),
members AS (SELECT place, len(shingles) AS size, unnest(shingles) AS shingle FROM shingled),
links AS MATERIALIZED (
    SELECT a.place AS a, b.place AS b
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.place, b.place, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reached AS (
    SELECT place, doc_id AS other_id FROM shingled
    UNION
    SELECT links.b, other_id FROM reached JOIN links ON links.a = reached.place
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id IS NOT DISTINCT FROM component_id AS kept
FROM shingled JOIN (SELECT place, min(other_id) AS component_id FROM reached GROUP BY place) USING (place)
