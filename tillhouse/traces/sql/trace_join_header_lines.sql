SELECT factura, venta_id, tipo_compra, detalle_id FROM {{purchases}} JOIN {{lines}} USING (factura)
