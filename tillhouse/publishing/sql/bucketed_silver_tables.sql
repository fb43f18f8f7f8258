-- Each invoice's rows in the two silver tables and in their join. Its bucket is left out.
SELECT factura, count(*) FILTER (is_purchase) AS purchases, count(*) FILTER (NOT is_purchase) AS lines,
    if(factura IS NULL, 0, purchases * lines) AS fact_rows
FROM (
    SELECT factura, true AS is_purchase FROM {{silver_purchases}}
    UNION ALL
    SELECT factura, false FROM {{silver_details}}
)
GROUP BY factura
