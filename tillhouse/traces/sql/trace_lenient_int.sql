SELECT *, {{whole_number: raw}} AS cleaned
FROM ({{purchase_values: venta_id, estado}} UNION ALL {{detail_values: detalle_id, oferta_id, unidades}})
