WITH customers AS (
    SELECT cliente_id, CAST(DATE '2025-06-16' - max(fecha_orden) AS INTEGER) AS recency_days,
        count(*) AS frequency, sum(amount) AS monetary
    FROM {{invoice_totals}}
    WHERE estado <> 'Cancelado' AND cliente_id IS NOT NULL AND fecha_orden <= DATE '2025-06-16'
    GROUP BY cliente_id
)
SELECT *,
    CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER) AS r_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS INTEGER) AS f_score,
    CAST(1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER () AS INTEGER) AS m_score
FROM customers
