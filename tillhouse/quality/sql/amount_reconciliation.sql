WITH matches AS (SELECT factura, count(*) AS n FROM {{purchases}} GROUP BY factura)
SELECT nombre_archivo,
    count(*) AS lines,
    count(*) FILTER (subtotal IS NULL OR NOT abs(subtotal) <= 1e15) AS unpriced_lines,
    sum(amount) AS silver_amount,
    coalesce(sum(amount) FILTER (factura IS NULL), 0) AS no_invoice_amount,
    coalesce(sum(amount) FILTER (factura IS NOT NULL AND n IS NULL), 0) AS orphan_amount,
    coalesce(sum(amount * (n - 1)), 0) AS multiplied_amount,
    coalesce(sum(amount * n), 0) AS gold_amount
FROM {{lines}} LEFT JOIN matches USING (factura)
GROUP BY nombre_archivo
