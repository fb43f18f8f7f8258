WITH RECURSIVE used AS (
    SELECT producto, CAST(date_trunc('month', received_at) AS DATE) AS month, unidades, subtotal
    FROM {{judged_prices}}
    WHERE producto IS NOT NULL AND unidades > 0 AND isfinite(subtotal) AND subtotal > 0
        AND NOT is_outlier
), levels(step, month, level) AS (
    SELECT DISTINCT 0, month, CAST(1 AS DOUBLE) FROM used
    UNION ALL
    SELECT step + 1, month, sum(subtotal) / sum(unidades * base_price)
    FROM (
        SELECT *, sum(subtotal / level) OVER product / sum(unidades) OVER product AS base_price
        FROM used JOIN levels USING (month)
        WHERE step < 30
        WINDOW product AS (PARTITION BY producto)
    )
    GROUP BY step, month
)
SELECT month, count(*) AS lines, count(DISTINCT producto) AS products,
    level / first(level) OVER (ORDER BY month) AS price_index
FROM used JOIN levels USING (month)
WHERE step = 30
GROUP BY month, level
