WITH active AS (
    SELECT DISTINCT cliente_id, CAST(date_trunc('month', fecha_orden) AS DATE) AS month
    FROM {{purchases}}
    WHERE estado <> 'Cancelado' AND cliente_id IS NOT NULL AND fecha_orden <= DATE '2025-06-16'
), cohorts AS (
    SELECT cliente_id, min(month) AS cohort_month, count(*) OVER (PARTITION BY min(month)) AS cohort_size
    FROM active GROUP BY cliente_id
)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
    count(*) AS customers, cohort_size, count(*) / cohort_size AS retention
FROM active JOIN cohorts USING (cliente_id)
GROUP BY cohort_month, months_since, cohort_size
