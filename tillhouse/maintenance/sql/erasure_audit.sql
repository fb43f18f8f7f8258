-- What an erasure on 2024-06-16 would blank in freshly loaded layers, which have no staged copies.
WITH judged AS (
    SELECT factura, strftime(raw.received_at, '%Y-%m') AS received_month,
        CASE WHEN cliente_id IS NULL THEN raw.received_at
            ELSE max(raw.received_at) OVER (PARTITION BY cliente_id)
        END < TIMESTAMP '2024-06-16' AS expired,
        coalesce(raw.nombres, raw.apellidos, raw.nota) IS NOT NULL
            OR raw.cliente_code IS DISTINCT FROM CAST(cliente_id AS VARCHAR) AS raw_personal,
        num_documento IS NOT NULL OR nombre_cliente != '' AS personal
    FROM {{purchase_rules: feed_union_by_name}}
), layers AS (
    SELECT 'bronze_purchases' AS table_name, received_month, expired, raw_personal AS personal
    FROM judged
    UNION ALL SELECT 'silver_purchases', received_month, expired, personal FROM judged
    UNION ALL SELECT 'gold_fact', received_month, expired, personal
    FROM judged JOIN {{silver_details}} USING (factura)
)
SELECT table_name, received_month, false AS staged, count(*) AS row_count,
    count(*) FILTER (expired) AS expired_rows,
    count(*) FILTER (expired AND personal) AS exposed_rows
FROM layers GROUP BY table_name, received_month
