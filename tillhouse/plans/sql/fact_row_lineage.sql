WITH records AS (
    SELECT feed, file_path, record_no,
        upper(trim({{landed_field: factura}}, ' ')) AS factura,
        {{landed_field: venta_id}} AS sale,
        {{landed_field: detalle_id}} AS line,
        {{landed_field: unidades}} AS units,
        {{landed_field: precio_unitario}} AS price
    FROM {{landed_records}}
    WHERE status = 'ok'
)
SELECT p.file_path AS purchase_file, p.record_no AS purchase_record,
    l.file_path AS detail_file, l.record_no AS detail_record, factura,
    {{whole_number: p.sale}} AS venta_id,
    {{whole_number: l.line}} AS detalle_id,
    {{whole_number: l.units}} * {{real_number: l.price}} AS subtotal
FROM records AS p JOIN records AS l USING (factura)
WHERE p.feed <> 'detail' AND l.feed = 'detail'
