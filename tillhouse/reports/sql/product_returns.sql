SELECT producto,
    CAST(coalesce(sum(unidades) FILTER (unidades > 0), 0) AS BIGINT) AS sold_units,
    CAST(-sum(unidades) FILTER (unidades < 0) AS BIGINT) AS returned_units,
    count(*) FILTER (unidades < 0) AS return_lines,
    -sum(amount) FILTER (unidades < 0) AS refunds,
    returned_units / nullif(sold_units, 0) AS return_rate
FROM {{lines}}
ANTI JOIN (SELECT factura FROM {{latest_purchases}} WHERE estado = 'Cancelado') USING (factura)
WHERE producto <> ''
GROUP BY producto
HAVING min(unidades) < 0
