SELECT departamento, estado, grupo_dias_abierto,
    count(DISTINCT factura) AS invoices, count(*) AS fact_rows,
    CAST(sum(coalesce(unidades, 0)) AS BIGINT) AS units, sum(amount) AS amount,
    min(fecha_orden) AS oldest_order
FROM {{sales}}
WHERE estado IN ('Creado', 'En Curso', 'Programado')
GROUP BY ALL
