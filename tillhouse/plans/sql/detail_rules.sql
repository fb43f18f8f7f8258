-- The silver line columns of the statement $input, its unit price, and its own row as raw.
SELECT * EXCLUDE (price, raw), unidades * price AS subtotal, price, raw
FROM (
    SELECT
        {{whole_number: raw.detalle_id}} AS detalle_id,
        upper(trim(raw.factura, ' ')) AS factura,
        {{whole_number: raw.oferta_id}} AS oferta_id,
        trim(raw.categoria, ' ') AS categoria,
        trim(raw.subcategoria, ' ') AS subcategoria,
        trim(raw.producto, ' ') AS producto,
        {{whole_number: raw.unidades}} AS unidades,
        {{real_number: raw.precio_unitario}} AS price,
        raw
    FROM {{$input}} AS raw
)
