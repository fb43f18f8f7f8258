-- The fact columns of purchases p and lines l.
SELECT venta_id, factura, fecha_orden, fecha_envio, estado, metodo_pago, grupo_dias_abierto,
    cliente_id, tipo_documento, num_documento, nombre_cliente, tipo_cliente, vendedor, departamento,
    detalle_id, categoria, subcategoria, producto, unidades, subtotal
FROM p JOIN l USING (factura)
