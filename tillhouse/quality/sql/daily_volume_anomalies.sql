WITH calendar AS (
    SELECT tipo_compra, unnest({{report_days}}) AS day
    FROM (VALUES ('Presencial'), ('Online')) AS channels(tipo_compra)
), daily AS (
    SELECT c.tipo_compra, day, count(fecha_orden) AS purchases
    FROM calendar c LEFT JOIN {{purchases}} p ON p.tipo_compra = c.tipo_compra AND fecha_orden = day
    GROUP BY ALL
), compared AS (
    SELECT d.*, median(earlier.purchases) AS baseline
    FROM daily d JOIN daily earlier
        ON earlier.tipo_compra = d.tipo_compra AND d.day - earlier.day IN (7, 14, 21, 28)
    WHERE d.day >= DATE '2024-01-29'
    GROUP BY ALL
)
SELECT *,
    CASE
        WHEN baseline >= 5 AND purchases < baseline / 2 THEN 'low'
        WHEN baseline >= 5 AND purchases > baseline * 2 THEN 'high'
        ELSE 'normal'
    END AS flag
FROM compared
