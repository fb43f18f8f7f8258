WITH p AS (
    SELECT *, CASE tipo_compra WHEN 'Online' THEN 'online_purchases' ELSE 'store_purchases' END AS t
    FROM {{purchase_rules: feed_union_by_name}}
), l AS (
    SELECT *, 'purchase_details' AS t FROM {{detail_rules: raw_details}}
), cells(table_name, column_name, value, is_null) AS (
    SELECT t, 'venta_id', raw.venta_id, venta_id IS NULL FROM p
    UNION ALL SELECT t, 'estado', raw.estado, {{whole_number: raw.estado}} IS NULL FROM p
    UNION ALL SELECT t, 'cliente_code', raw.cliente_code, cliente_id IS NULL FROM p
    UNION ALL SELECT t, 'fecha_orden', raw.fecha_orden, fecha_orden IS NULL FROM p
    UNION ALL SELECT t, 'fecha_entrega', raw.fecha_entrega, fecha_entrega IS NULL FROM p
    UNION ALL SELECT t, 'fecha_envio', raw.fecha_envio, fecha_envio IS NULL FROM p
    UNION ALL SELECT t, 'detalle_id', raw.detalle_id, detalle_id IS NULL FROM l
    UNION ALL SELECT t, 'oferta_id', raw.oferta_id, oferta_id IS NULL FROM l
    UNION ALL SELECT t, 'unidades', raw.unidades, unidades IS NULL FROM l
    UNION ALL SELECT t, 'precio_unitario', raw.precio_unitario, price IS NULL FROM l
), audited(table_name, column_name) AS (
    SELECT t, unnest(['venta_id', 'estado', 'cliente_code', 'fecha_orden', 'fecha_entrega', 'fecha_envio'])
    FROM (VALUES ('store_purchases'), ('online_purchases')) AS feeds(t)
    UNION ALL
    SELECT 'purchase_details', unnest(['detalle_id', 'oferta_id', 'unidades', 'precio_unitario'])
), worst AS (
    SELECT table_name, column_name, value AS top_lost_value, count(*) AS n
    FROM cells WHERE is_null AND value IS NOT NULL
    GROUP BY table_name, column_name, value
    QUALIFY row_number() OVER (PARTITION BY table_name, column_name ORDER BY count(*) DESC, value) = 1
)
SELECT table_name, column_name,
    count(is_null) - count(value) AS missing,
    count(*) FILTER (NOT is_null) AS converted,
    count(value) FILTER (is_null) AS lost,
    any_value(top_lost_value) AS top_lost_value,
    coalesce(any_value(n), 0) AS top_lost_count
FROM audited
LEFT JOIN cells USING (table_name, column_name)
LEFT JOIN worst USING (table_name, column_name)
GROUP BY table_name, column_name
