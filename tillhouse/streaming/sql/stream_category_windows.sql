SELECT window_start, window_start + INTERVAL 24 HOUR AS window_end, categoria, count(*) AS lines,
    CAST(sum(coalesce(unidades, 0)) AS BIGINT) AS units, sum(amount) AS amount
FROM (
    SELECT *, time_bucket(INTERVAL 6 HOUR, received_at) - to_hours(6 * unnest(range(4))) AS window_start
    FROM {{lines}}
)
GROUP BY window_start, categoria
