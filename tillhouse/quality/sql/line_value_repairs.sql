WITH sent AS (
    SELECT factura, detalle_id, string_split(raw.file_path, '/')[-1] AS nombre_archivo,
        raw.unidades AS raw_unidades, raw.precio_unitario AS raw_precio_unitario,
        regexp_full_match(raw.precio_unitario, '\s*\d+,\d\d?\s*') AS has_comma,
        regexp_full_match(raw.precio_unitario, '\s*(\$|S/\.?)\s*\d+(\.\d+)?\s*') AS has_sign,
        regexp_full_match(lower(raw.unidades), '\s*-?\d+\s*(und|unid|unidad|unidades)\.?\s*')
            AS has_word,
        unidades AS units, price
    FROM {{detail_rules: raw_details}}
)
SELECT factura, detalle_id, nombre_archivo, raw_unidades, raw_precio_unitario,
    list_filter(
        [if(has_comma, 'decimal_comma', NULL), if(has_sign, 'currency_sign', NULL),
            if(has_word, 'unit_word', NULL)],
        lambda name: name IS NOT NULL
    ) AS repairs,
    if(has_word, TRY_CAST(regexp_extract(raw_unidades, '-?\d+') AS INTEGER), units) AS unidades,
    if(has_comma OR has_sign,
        TRY_CAST(regexp_extract(replace(raw_precio_unitario, ',', '.'), '\d+(\.\d+)?') AS DOUBLE),
        price) AS precio_unitario,
    unidades * precio_unitario AS subtotal
FROM sent
WHERE has_comma OR has_sign OR has_word
