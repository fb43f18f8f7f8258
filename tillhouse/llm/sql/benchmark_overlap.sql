-- The words of each document that lie in a window of a benchmark item, and those items.
WITH texts AS (
    SELECT doc_id, NULL AS item_id, true AS is_document, text FROM documents
    UNION ALL
    SELECT NULL, item_id, false, text FROM benchmark
), split AS (
    SELECT * EXCLUDE (text), regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), items AS (
    SELECT item_id::VARCHAR AS item_id, words, least(len(words), 10) AS size
    FROM split WHERE NOT is_document AND len(words) > 0
), item_windows AS (
    SELECT item_id, size, unnest(list_transform(range(1, len(words) - size + 2),
                                 lambda i: array_to_string(words[i:i + size - 1], ' '))) AS passage
    FROM items
), document_windows AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS place,
           unnest(list_transform(range(1, len(words) - size + 2),
                                 lambda i: array_to_string(words[i:i + size - 1], ' '))) AS passage
    FROM split, (SELECT DISTINCT size FROM items) WHERE is_document
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(place, place + size)) AS place
          FROM document_windows JOIN item_windows USING (passage))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
       n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN hits USING (doc_id)
WHERE is_document
