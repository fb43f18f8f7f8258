WITH p AS {{purchase_rules: feed_union_by_name}},
dates(tipo_compra, column_name, value, day) AS (
    SELECT tipo_compra, 'fecha_orden', raw.fecha_orden, fecha_orden FROM p
    UNION ALL SELECT tipo_compra, 'fecha_entrega', raw.fecha_entrega, fecha_entrega FROM p
    UNION ALL SELECT tipo_compra, 'fecha_envio', raw.fecha_envio, fecha_envio FROM p
)
SELECT tipo_compra, column_name,
    regexp_replace(regexp_replace(value, '[A-Za-z]', 'a', 'g'), '[0-9]', '9', 'g') AS shape,
    count(*) AS value_count, count(day) AS parsed, min(day) AS min_date, max(day) AS max_date
FROM dates
WHERE value IS NOT NULL
GROUP BY ALL
