-- The raw purchases without the personal values of those that expired on 2024-06-16.
WITH judged AS (
    SELECT raw, cliente_id,
        CASE WHEN cliente_id IS NULL THEN raw.received_at
            ELSE max(raw.received_at) OVER (PARTITION BY cliente_id)
        END < TIMESTAMP '2024-06-16' AS erased
    FROM {{purchase_rules: feed_union_by_name}}
)
SELECT * EXCLUDE (cliente_id) REPLACE (
    if(erased, CAST(cliente_id AS VARCHAR), cliente_code) AS cliente_code,
    if(erased, NULL, nombres) AS nombres,
    if(erased, NULL, apellidos) AS apellidos,
    if(erased, NULL, nota) AS nota)
FROM (SELECT unnest(raw), cliente_id, erased FROM judged)
