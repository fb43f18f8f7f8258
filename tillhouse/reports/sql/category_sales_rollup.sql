SELECT CAST(3 - bit_count(grouping(month, categoria, subcategoria)) AS INTEGER) AS level,
    month, categoria, subcategoria,
    count(DISTINCT factura) AS invoices, count(*) AS fact_rows,
    CAST(sum(coalesce(unidades, 0)) AS BIGINT) AS units, sum(amount) AS amount
FROM {{sales}}
GROUP BY ROLLUP (month, categoria, subcategoria)
HAVING count(*) > 0
