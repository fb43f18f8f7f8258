SELECT
    {{landed_field: venta_id}} AS venta_id,
    {{landed_field: factura}} AS factura,
    {{landed_field: fecha_orden}} AS fecha_orden,
    {{landed_field: fecha_entrega}} AS fecha_entrega,
    {{landed_field: fecha_envio}} AS fecha_envio,
    {{landed_field: estado}} AS estado,
    {{landed_field: cliente_code}} AS cliente_code,
    {{landed_field: tipo_cliente}} AS tipo_cliente,
    {{landed_field: nombres}} AS nombres,
    {{landed_field: apellidos}} AS apellidos,
    {{landed_field: vendedor}} AS vendedor,
    {{landed_field: departamento}} AS departamento,
    {{landed_field: metodo_pago}} AS metodo_pago,
    CASE feed WHEN 'store' THEN 'Presencial' ELSE 'Online' END AS tipo_compra
FROM {{landed_records}}
WHERE feed <> 'detail' AND status = 'ok'
