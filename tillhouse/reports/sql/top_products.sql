SELECT month, categoria,
    CAST(row_number() OVER (PARTITION BY month, categoria ORDER BY sum(s.amount) DESC, producto)
        AS INTEGER) AS position,
    producto, CAST(sum(coalesce(unidades, 0)) AS BIGINT) AS units, sum(s.amount) AS amount
FROM {{sales}} s
WHERE month IS NOT NULL AND categoria IS NOT NULL AND producto IS NOT NULL
GROUP BY month, categoria, producto
QUALIFY position <= 5
