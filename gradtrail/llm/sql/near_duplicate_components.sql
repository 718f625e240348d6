WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
           ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN generate_series(1, greatest(len(words) - 4, 1))]) AS shingle
    FROM texts WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(*) AS n_shingles FROM shingles GROUP BY ALL
), sized AS (
    SELECT * FROM shingles JOIN sizes USING (doc_id)
), links AS (
    SELECT a.doc_id, b.doc_id AS other_id
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 80 * (a.n_shingles + b.n_shingles - count(*))
), reachable AS (
    SELECT doc_id, other_id FROM links
    UNION
    SELECT reachable.doc_id, links.other_id FROM reachable JOIN links ON links.doc_id = reachable.other_id
)
SELECT doc_id, coalesce(n_shingles, 0) AS n_shingles, coalesce(min(other_id), doc_id) AS component_id
FROM documents LEFT JOIN sizes USING (doc_id) LEFT JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles
