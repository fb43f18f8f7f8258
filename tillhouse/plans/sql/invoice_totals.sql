SELECT factura, tipo_compra, fecha_orden, estado, cliente_id, tipo_cliente, vendedor, departamento,
    metodo_pago,
    count(*) AS lines,
    count(DISTINCT producto) AS products,
    CAST(sum(coalesce(unidades, 0)) AS BIGINT) AS units,
    sum(amount) AS amount,
    count(*) FILTER (subtotal IS NULL OR NOT abs(subtotal) <= 1e15) AS unpriced_lines
FROM {{latest_purchases}} JOIN {{lines}} USING (factura)
GROUP BY ALL
