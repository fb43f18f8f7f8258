SELECT p.factura, p.cliente_id, p.fecha_orden, c.version
FROM {{latest_purchases}} AS p
LEFT JOIN {{customer_dimension}} AS c
    ON p.cliente_id = c.cliente_id
    AND p.fecha_orden >= c.valid_from
    AND p.fecha_orden < coalesce(c.valid_to, DATE 'infinity')
