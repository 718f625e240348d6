WITH texts AS (
    SELECT doc_id, item_id::VARCHAR AS item_id, regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
           ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), lengths AS (
    SELECT DISTINCT least(len(words), 10) AS n FROM texts WHERE item_id IS NOT NULL AND len(words) > 0
), passages AS (
    SELECT doc_id, item_id, n, unnest(generate_series(1, len(words) - n + 1)) AS place,
           unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN generate_series(1, len(words) - n + 1)]) AS passage
    FROM texts JOIN lengths ON item_id IS NULL OR n = least(len(words), 10)
), hits AS (
    SELECT docs.doc_id, items.item_id, unnest(range(docs.place, docs.place + docs.n)) AS word
    FROM passages docs JOIN passages items USING (passage)
    WHERE items.item_id IS NOT NULL
), found AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids FROM hits GROUP BY ALL
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN found USING (doc_id)
WHERE item_id IS NULL
