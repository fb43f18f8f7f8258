WITH RECURSIVE contents AS {{basket_contents}},
total AS (SELECT count(DISTINCT factura) AS n FROM contents),
holders(factura, productos) AS (
    SELECT factura, [producto] FROM contents
    QUALIFY count(*) OVER (PARTITION BY producto) >= greatest(5, (SELECT n FROM total) / 1000)
    UNION ALL
    SELECT factura, list_append(productos, producto)
    FROM holders JOIN contents USING (factura)
    WHERE producto > productos[-1] AND len(productos) < 4
    QUALIFY count(*) OVER (PARTITION BY productos, producto) >= greatest(5, (SELECT n FROM total) / 1000)
)
SELECT productos, CAST(len(productos) AS INTEGER) AS set_size, count(*) AS baskets,
    count(*) / (SELECT n FROM total) AS support
FROM holders
WHERE len(productos) > 1
GROUP BY productos
