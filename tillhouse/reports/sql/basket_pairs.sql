WITH contents AS {{basket_contents}},
counted AS (SELECT *, count(*) OVER (PARTITION BY producto) AS n FROM contents QUALIFY n >= 5)
SELECT a.producto AS producto_a, b.producto AS producto_b, count(*) AS baskets,
    a.n AS baskets_a, b.n AS baskets_b,
    count(*) / a.n AS confidence_ab, count(*) / b.n AS confidence_ba,
    count(*) * (SELECT count(DISTINCT factura) FROM contents) / (a.n * b.n) AS lift
FROM counted a JOIN counted b ON a.factura = b.factura AND a.producto < b.producto
GROUP BY a.producto, b.producto, a.n, b.n
HAVING count(*) >= 5
