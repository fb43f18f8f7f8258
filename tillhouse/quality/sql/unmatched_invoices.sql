WITH p AS {{purchases}}, l AS {{lines}},
dropped AS (
    SELECT 'purchase' AS side, factura, received_at FROM p ANTI JOIN l USING (factura)
    UNION ALL
    SELECT 'line', factura, received_at FROM l ANTI JOIN p USING (factura)
)
SELECT side, factura, count(*) AS dropped_rows,
    min(received_at) AS first_received, max(received_at) AS last_received
FROM dropped
GROUP BY ALL
