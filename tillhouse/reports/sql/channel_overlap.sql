WITH orders AS (
    SELECT cliente_id, tipo_compra = 'Online' AS online, fecha_orden,
        CAST(date_trunc('quarter', fecha_orden) AS DATE) AS quarter
    FROM {{purchases}} WHERE cliente_id IS NOT NULL AND fecha_orden IS NOT NULL
), converts AS (
    SELECT cliente_id, min(quarter) FILTER (online) AS quarter, true AS is_new
    FROM orders GROUP BY cliente_id
    HAVING min(fecha_orden) FILTER (NOT online) < min(fecha_orden) FILTER (online)
), habits AS (
    SELECT quarter, cliente_id, bool_or(online) AS ever, bool_and(online) AS always
    FROM orders GROUP BY ALL
)
SELECT quarter, count(*) FILTER (NOT ever) AS store_only, count(*) FILTER (always) AS online_only,
    count(*) FILTER (ever AND NOT always) AS both_channels, count(is_new) AS new_to_online
FROM habits LEFT JOIN converts USING (cliente_id, quarter)
GROUP BY quarter
