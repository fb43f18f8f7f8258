-- The fact, rebuilt from the erased raw purchases.
SELECT venta_id, factura, fecha_orden, fecha_envio, estado, metodo_pago, grupo_dias_abierto,
    cliente_id, tipo_documento, num_documento, nombre_cliente, tipo_cliente, vendedor, departamento,
    detalle_id, categoria, subcategoria, producto, unidades, subtotal, raw.erased AS erased
FROM {{purchase_rules: erased_bronze}} JOIN {{silver_details}} USING (factura)
