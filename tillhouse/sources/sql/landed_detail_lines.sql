-- The lines of all detail files, accepted or not, matched by column name.
SELECT
    {{landed_field: detalle_id}} AS detalle_id,
    {{landed_field: factura}} AS factura,
    {{landed_field: oferta_id}} AS oferta_id,
    {{landed_field: categoria}} AS categoria,
    {{landed_field: subcategoria}} AS subcategoria,
    {{landed_field: producto}} AS producto,
    {{landed_field: unidades}} AS unidades,
    {{landed_field: precio_unitario}} AS precio_unitario,
    file_path, status, names
FROM {{landed_records}}
WHERE feed = 'detail'
