SELECT raw.unidades, raw.precio_unitario, count(*) AS row_count, subtotal
FROM {{detail_rules: raw_details}}
GROUP BY raw.unidades, raw.precio_unitario, subtotal
