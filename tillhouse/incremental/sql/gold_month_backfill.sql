SELECT coalesce(strftime(fecha_orden, '%Y-%m'), 'sin_fecha') AS order_month,
    count(*) FILTER (greatest(p.received_at, l.received_at) < TIMESTAMP '2025-06-01') AS rows_before,
    count(*) AS rows_after,
    rows_before <> rows_after AS rewritten
FROM {{purchases}} p JOIN {{lines}} l USING (factura)
GROUP BY order_month
