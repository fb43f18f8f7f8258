SELECT detalle_id, factura, producto, price AS precio_unitario, median_price,
    price / median_price AS ratio
FROM {{judged_prices}}
WHERE is_outlier
