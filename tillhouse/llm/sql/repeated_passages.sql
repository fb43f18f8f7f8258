-- Each document without the 13-word windows that start in a document with a smaller id.
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n
    FROM split
), windows AS (
    SELECT doc_id, place, word, place + 12 <= n AS is_whole,
           string_agg(word, ' ') OVER (PARTITION BY doc_id ORDER BY place
                                       ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS passage
    FROM numbered
), repeats AS (
    SELECT doc_id, place, word,
           is_whole AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS starts_repeat
    FROM windows
), marked AS (
    SELECT doc_id, place, word,
           bool_or(starts_repeat) OVER (PARTITION BY doc_id ORDER BY place
                                        ROWS BETWEEN 12 PRECEDING AND CURRENT ROW) AS removed
    FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM split LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
