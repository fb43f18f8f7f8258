WITH spans AS (
    SELECT departamento, tipo_compra,
        fecha_orden <= fecha_envio AND fecha_envio <= fecha_entrega AS is_timed,
        CASE WHEN is_timed THEN CAST(fecha_envio - fecha_orden AS INTEGER) END AS ship_days,
        CASE WHEN is_timed THEN CAST(fecha_entrega - fecha_orden AS INTEGER) END AS days
    FROM {{purchases}}
    WHERE estado = 'Entregado'
)
SELECT departamento, tipo_compra, count(*) AS delivered, count(days) AS timed,
    {{median: ship_days}} AS median_ship_days,
    {{median: days}} AS median_delivery_days,
    {{ninth_decile: days}} AS p90_delivery_days,
    count(*) FILTER (days <= 7) / nullif(count(days), 0) AS within_7_days
FROM spans
GROUP BY departamento, tipo_compra
