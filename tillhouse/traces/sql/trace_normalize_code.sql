SELECT column_name, raw, CAST(sum(row_count) AS BIGINT) AS row_count, upper(trim(raw, ' ')) AS cleaned
FROM (
    SELECT * FROM {{purchase_values: factura, tipo_cliente}}
    UNION ALL
    SELECT 'factura', factura, count(*) FROM purchase_details GROUP BY factura
)
GROUP BY column_name, raw
