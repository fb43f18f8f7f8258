WITH products AS (
    SELECT producto, sum(s.amount) AS amount FROM {{sales}} s
    WHERE producto IS NOT NULL GROUP BY producto HAVING sum(s.amount) > 0
), ranked AS (
    SELECT *, row_number() OVER best_first AS position, sum(amount) OVER best_first AS so_far,
        sum(amount) OVER () AS total
    FROM products
    WINDOW best_first AS (ORDER BY amount DESC, producto)
)
SELECT producto, position, amount, so_far / total AS cumulative_share,
    CASE
        WHEN (so_far - amount) * 100 < total * 80 THEN 'A'
        WHEN (so_far - amount) * 100 < total * 95 THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM ranked
