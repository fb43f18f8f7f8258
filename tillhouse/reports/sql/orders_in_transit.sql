WITH trips AS (
    SELECT departamento, fecha_envio, fecha_entrega, unnest({{report_days}}) AS day
    FROM {{purchases}}
    WHERE fecha_envio IS NOT NULL AND (
        estado = 'Programado' AND fecha_entrega IS NULL
        OR estado = 'Entregado' AND fecha_entrega >= fecha_envio)
)
SELECT departamento, day,
    count(*) FILTER (fecha_envio = day) AS shipped,
    count(*) FILTER (fecha_entrega = day) AS delivered,
    count(*) FILTER (fecha_envio <= day AND (fecha_entrega IS NULL OR fecha_entrega > day)) AS in_transit
FROM trips
GROUP BY ALL
