SELECT *, count(*) OVER (PARTITION BY factura) AS versions
FROM {{purchases}}
WHERE factura IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY factura
    ORDER BY received_at DESC, venta_id DESC NULLS LAST, tipo_compra DESC, fecha_orden DESC NULLS LAST,
        fecha_entrega DESC NULLS LAST, fecha_envio DESC NULLS LAST, estado DESC,
        cliente_id DESC NULLS LAST, tipo_documento DESC NULLS LAST, num_documento DESC NULLS LAST,
        nombre_cliente DESC, tipo_cliente DESC NULLS LAST, vendedor DESC NULLS LAST,
        departamento DESC NULLS LAST, metodo_pago DESC NULLS LAST
) = 1
