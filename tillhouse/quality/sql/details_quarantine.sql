SELECT raw.file_path, raw.detalle_id, raw.factura, raw.oferta_id, raw.categoria, raw.subcategoria,
    raw.producto, raw.unidades, raw.precio_unitario, reasons
FROM (
    SELECT raw,
        list_filter([
            CASE WHEN detalle_id IS NULL THEN 'bad_line_id' END,
            CASE WHEN coalesce(factura, '') = '' THEN 'no_invoice' END,
            CASE WHEN coalesce(producto, '') = '' THEN 'no_product' END,
            CASE WHEN unidades IS NULL THEN 'bad_units' END,
            CASE WHEN price IS NULL OR NOT isfinite(price) OR price < 0 THEN 'bad_price' END,
            CASE WHEN raw.oferta_id IS NOT NULL AND oferta_id IS NULL THEN 'bad_offer' END
        ], lambda reason: reason IS NOT NULL) AS reasons
    FROM {{detail_rules: raw_details}}
)
WHERE len(reasons) > 0
