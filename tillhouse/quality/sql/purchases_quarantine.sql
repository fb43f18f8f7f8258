SELECT tipo_compra, venta_id, factura, received_at,
    list_filter([
        CASE WHEN venta_id IS NULL THEN 'bad_sale_id' END,
        CASE WHEN coalesce(factura, '') = '' THEN 'no_invoice' END,
        CASE WHEN fecha_orden IS NULL THEN 'bad_order_date' END,
        CASE WHEN fecha_orden > DATE '2025-06-16' THEN 'future_order' END,
        CASE WHEN estado = 'No Definido' THEN 'unknown_status' END,
        CASE WHEN cliente_id IS NULL THEN 'bad_customer' END,
        CASE WHEN tipo_documento IS NULL THEN 'unknown_document' END,
        CASE WHEN fecha_envio < fecha_orden THEN 'shipped_before_order' END,
        CASE WHEN fecha_entrega < fecha_envio THEN 'delivered_before_shipped' END
    ], lambda reason: reason IS NOT NULL) AS reasons
FROM {{purchases}}
WHERE len(reasons) > 0
