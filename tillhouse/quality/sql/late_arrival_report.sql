WITH bought AS (SELECT factura, min(received_at) AS bought_at FROM {{purchases}} GROUP BY factura),
lags AS (
    SELECT nombre_archivo, CAST(date_trunc('month', received_at) AS DATE) AS month,
        CAST(CAST(received_at AS DATE) - CAST(bought_at AS DATE) AS INTEGER) AS days
    FROM {{lines}} LEFT JOIN bought USING (factura)
)
SELECT nombre_archivo, month, count(*) AS lines, count(*) - count(days) AS unmatched,
    count(*) FILTER (days < -7) AS early, count(*) FILTER (days > 7) AS late,
    min(days) AS min_lag, {{median: days}} AS median_lag, max(days) AS max_lag
FROM lags
GROUP BY nombre_archivo, month
