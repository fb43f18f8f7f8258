WITH sellers AS (
    SELECT CAST(date_trunc('month', fecha_orden) AS DATE) AS month, departamento, vendedor,
        count(*) AS invoices, sum(amount) AS amount
    FROM {{invoice_totals}}
    WHERE estado <> 'Cancelado' AND fecha_orden IS NOT NULL
        AND departamento IS NOT NULL AND vendedor IS NOT NULL
    GROUP BY ALL
)
SELECT s.*,
    CAST(rank() OVER (PARTITION BY s.month, s.departamento ORDER BY s.amount DESC) AS INTEGER)
        AS seller_rank,
    s.amount / nullif(sum(s.amount) OVER (PARTITION BY s.month, s.departamento), 0) AS share,
    s.amount - earlier.amount AS amount_change
FROM sellers s LEFT JOIN sellers earlier
    ON earlier.departamento = s.departamento AND earlier.vendedor = s.vendedor
    AND earlier.month = s.month - INTERVAL 1 MONTH
