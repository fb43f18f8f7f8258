WITH used AS (
    SELECT categoria, fecha_orden AS day, amount FROM {{sales}}
    WHERE categoria IS NOT NULL AND fecha_orden BETWEEN DATE '2024-01-01' AND DATE '2025-06-16'
), calendar AS (
    SELECT categoria, unnest({{report_days}}) AS day FROM (SELECT DISTINCT categoria FROM used)
), daily AS (
    SELECT categoria, day, coalesce(sum(amount), 0) AS amount
    FROM calendar LEFT JOIN used USING (categoria, day)
    GROUP BY ALL
)
SELECT *,
    sum(amount) OVER (PARTITION BY categoria ORDER BY day ROWS 6 PRECEDING) AS amount_7d,
    sum(amount) OVER (PARTITION BY categoria, year(day) ORDER BY day) AS amount_ytd,
    lag(amount, 364) OVER (PARTITION BY categoria ORDER BY day) AS amount_prior_year
FROM daily
