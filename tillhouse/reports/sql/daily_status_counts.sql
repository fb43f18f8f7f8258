WITH periods AS (
    SELECT estado, CAST(valid_from AS DATE) AS entered_on, CAST(valid_to AS DATE) AS exited_on,
        CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day
    FROM {{order_status_history}}, (
        SELECT CAST(min(changed_at) AS DATE) AS first_day, CAST(max(changed_at) AS DATE) AS last_day
        FROM purchase_changes WHERE factura IS NOT NULL
    )
)
SELECT estado, day,
    count(*) FILTER (entered_on = day) AS entered,
    count(*) FILTER (exited_on = day) AS exited,
    count(*) FILTER (entered_on <= day AND (exited_on IS NULL OR exited_on > day)) AS invoices
FROM periods
GROUP BY ALL
