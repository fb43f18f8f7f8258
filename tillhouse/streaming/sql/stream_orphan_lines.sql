WITH p AS {{purchases}}, l AS {{lines}},
clock AS (SELECT max(received_at) AS now FROM (SELECT received_at FROM p UNION ALL SELECT received_at FROM l)),
started AS (
    SELECT factura, min(received_at) AS first_line_at, min(received_at) + INTERVAL 14 DAY AS deadline
    FROM l GROUP BY factura
), bought AS (SELECT factura, min(received_at) AS resolved_at FROM p GROUP BY factura)
SELECT factura, first_line_at, deadline, count(*) AS lines, resolved_at
FROM started JOIN l USING (factura) LEFT JOIN bought USING (factura)
WHERE received_at <= deadline AND deadline < (SELECT now FROM clock)
    AND (resolved_at IS NULL OR resolved_at > deadline)
GROUP BY ALL
