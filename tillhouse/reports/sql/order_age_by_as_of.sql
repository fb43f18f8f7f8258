WITH aged AS (
    SELECT as_of, CAST(as_of - fecha_orden AS INTEGER) AS days
    FROM (
        SELECT fecha_orden, DATE '2025-06-16' + CAST(unnest(range(15)) AS INTEGER) AS as_of
        FROM {{purchases}} WHERE dias_abierto IS NOT NULL
    )
)
SELECT as_of, {{age_bucket: days}} AS grupo_dias_abierto,
    count(*) AS purchases, min(days) AS min_days, max(days) AS max_days
FROM aged
GROUP BY ALL
