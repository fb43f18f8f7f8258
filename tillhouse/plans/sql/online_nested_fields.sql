-- DuckDB takes the first value of a repeated key, so this holds only for documents without any.
WITH objects AS (
    SELECT file_path, unnest(objects) AS object, generate_subscripts(objects, 1) AS record_no
    FROM {{json_documents}}
), purchases AS (
    SELECT file_path, record_no AS object_no, upper(trim({{landed_field: factura}}, ' ')) AS factura,
        json_extract(object, '$.Cupones[*]') AS coupons, json_extract(object, '$.Recojo') AS pickup
    FROM {{landed_records}} JOIN objects USING (file_path, record_no)
    WHERE feed = 'online' AND status = 'ok'
)
SELECT file_path, object_no, 'cupon' AS kind, CAST(place AS INTEGER) AS position, factura,
    if(json_type(coupon) = 'VARCHAR', json_extract_string(coupon, '$'), NULL) AS cupon,
    NULL AS punto, NULL AS piso
FROM (SELECT *, unnest(coupons) AS coupon, generate_subscripts(coupons, 1) AS place FROM purchases)
UNION ALL
SELECT file_path, object_no, 'recojo', 1, factura, NULL,
    if(json_type(pickup, '$.Punto') = 'VARCHAR', json_extract_string(pickup, '$.Punto'), NULL),
    if(json_type(pickup, '$.Piso') IN ('BIGINT', 'UBIGINT'),
        TRY_CAST(json_extract_string(pickup, '$.Piso') AS INTEGER), NULL)
FROM purchases
WHERE json_type(pickup) = 'OBJECT'
