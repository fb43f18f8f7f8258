-- Every file with its names as sent and as columns, its status and its number of records.
WITH csv AS (
    SELECT feed, file_path, any_value(fields) FILTER (is_header) AS raw_names, count(*) - 1 AS records
    FROM {{csv_lines}}
    GROUP BY ALL
), csv_files AS (
    SELECT 'store' AS feed, file_path FROM store_files
    UNION ALL
    SELECT 'detail', file_path FROM detail_files
), opened AS (
    SELECT feed, file_path, raw_names IS NULL AS is_empty, raw_names, records
    FROM csv_files LEFT JOIN csv USING (feed, file_path)
    UNION ALL
    SELECT 'online', file_path, is_empty,
        list_distinct(flatten(list_transform(objects, lambda o: json_keys(o)))), len(objects)
    FROM {{json_documents}}
), named AS (
    SELECT *,
        list_transform(raw_names, lambda name: CASE feed
            WHEN 'online' THEN regexp_replace(
                lower(name[1] || regexp_replace(name[2:], '([A-Z])', '_\1', 'g')),
                '^venta_i_d$', 'venta_id')
            WHEN 'store' THEN regexp_replace(lower(replace(name, ' ', '_')), '^ventaid$', 'venta_id')
            ELSE lower(replace(name, ' ', '_'))
        END) AS names,
        CASE feed
            WHEN 'detail' THEN ['detalle_id', 'factura', 'oferta_id', 'categoria', 'subcategoria',
                'producto', 'unidades', 'precio_unitario']
            ELSE ['venta_id', 'factura', 'fecha_orden', 'fecha_entrega', 'fecha_envio', 'estado',
                'cliente_code', 'tipo_cliente', 'nombres', 'apellidos', 'vendedor', 'departamento',
                'metodo_pago']
        END AS required
    FROM opened
)
SELECT *,
    CASE
        WHEN is_empty THEN 'empty'
        WHEN names IS NULL THEN 'invalid_json'
        WHEN len(list_distinct(names)) < len(names) THEN 'name_collision'
        WHEN feed = 'detail' AND names <> required THEN 'header_mismatch'
        ELSE 'ok'
    END AS status
FROM named
