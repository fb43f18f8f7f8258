SELECT * EXCLUDE (price, amount, nombre_archivo),
    count(*) OVER (PARTITION BY factura, detalle_id) AS versions
FROM {{lines}}
WHERE factura IS NOT NULL AND detalle_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY factura, detalle_id
    ORDER BY received_at DESC, oferta_id DESC NULLS LAST, categoria DESC NULLS LAST,
        subcategoria DESC NULLS LAST, producto DESC NULLS LAST, unidades DESC NULLS LAST,
        subtotal DESC NULLS LAST
) = 1
