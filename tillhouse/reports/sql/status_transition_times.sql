WITH periods AS {{order_status_history}},
steps AS (
    SELECT a.estado AS from_estado, b.estado AS to_estado,
        (epoch_us(a.valid_to) - epoch_us(a.valid_from)) // 60000000 AS wait
    FROM periods a JOIN periods b ON b.factura = a.factura AND b.version = a.version + 1
)
SELECT from_estado, to_estado, count(*) AS moves,
    count(*) / sum(count(*)) OVER (PARTITION BY from_estado) AS share,
    {{median: wait}} AS median_minutes, {{ninth_decile: wait}} AS p90_minutes
FROM steps
GROUP BY from_estado, to_estado
