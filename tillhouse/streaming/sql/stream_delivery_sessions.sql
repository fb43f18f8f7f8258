WITH marked AS (
    SELECT *, received_at > lag(received_at) OVER in_time_order + INTERVAL 6 HOUR AS starts
    FROM {{lines}}
    WINDOW in_time_order AS (PARTITION BY nombre_archivo, factura ORDER BY received_at)
), numbered AS (
    SELECT *,
        count(*) FILTER (starts) OVER (PARTITION BY nombre_archivo, factura ORDER BY received_at)
            AS delivery
    FROM marked
)
SELECT nombre_archivo, factura, min(received_at) AS first_received, max(received_at) AS last_received,
    count(*) AS lines, CAST(coalesce(sum(unidades), 0) AS BIGINT) AS units
FROM numbered
GROUP BY nombre_archivo, factura, delivery
