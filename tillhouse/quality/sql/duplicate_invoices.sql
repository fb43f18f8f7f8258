WITH repeated AS (
    SELECT factura, count(*) AS purchase_rows,
        CASE
            WHEN count(DISTINCT venta_id) > 1 THEN 'reused'
            WHEN count(DISTINCT p) > 1 THEN 'revised'
            ELSE 'repeated'
        END AS cause
    FROM {{silver_purchases}} AS p
    WHERE factura IS NOT NULL
    GROUP BY factura
    HAVING count(*) > 1
)
SELECT r.factura, purchase_rows, cause, count(l.factura) AS line_rows,
    (purchase_rows - 1) * count(l.factura) AS surplus_fact_rows
FROM repeated r LEFT JOIN {{lines}} l ON l.factura = r.factura
GROUP BY r.factura, purchase_rows, cause
