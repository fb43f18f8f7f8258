WITH usual AS (
    SELECT producto, CAST(date_trunc('month', received_at) AS DATE) AS month, nombre_archivo,
        {{median: price}} AS usual_price
    FROM {{lines}}
    WHERE producto IS NOT NULL AND oferta_id IS NULL AND isfinite(price) AND price > 0
    GROUP BY producto, month, nombre_archivo
)
SELECT producto, month, count(*) AS retailers,
    first(nombre_archivo ORDER BY usual_price, nombre_archivo) AS cheapest,
    min(usual_price) AS low_price, max(usual_price) AS high_price,
    max(usual_price) / min(usual_price) AS price_ratio
FROM usual
GROUP BY producto, month
HAVING count(*) > 1
