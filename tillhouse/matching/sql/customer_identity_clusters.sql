WITH RECURSIVE uses AS (
    SELECT DISTINCT cliente_id,
        CASE WHEN NOT regexp_full_match(num_documento, '0*') THEN num_documento END AS document
    FROM {{purchases}} WHERE cliente_id IS NOT NULL
), reach(cliente_id, other) AS (
    SELECT DISTINCT cliente_id, cliente_id FROM uses
    UNION
    SELECT reach.cliente_id, b.cliente_id
    FROM reach JOIN uses a ON a.cliente_id = other JOIN uses b ON b.document = a.document
)
SELECT reach.cliente_id, min(other) AS cluster_id, count(DISTINCT other) AS cluster_size,
    count(DISTINCT document) AS cluster_documents
FROM reach JOIN uses ON uses.cliente_id = other
GROUP BY reach.cliente_id
