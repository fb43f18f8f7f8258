WITH used AS (
    SELECT * FROM {{purchases}}
    WHERE cliente_id IS NOT NULL AND fecha_orden IS NOT NULL
        AND tipo_cliente IS NOT NULL AND departamento IS NOT NULL
), days AS (
    SELECT cliente_id, fecha_orden, max([tipo_cliente, departamento]) AS state,
        max(nombre_cliente) AS nombre_cliente, max(num_documento) AS num_documento, count(*) AS n
    FROM used GROUP BY ALL
), marked AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY cliente_id ORDER BY fecha_orden)
        AS starts
    FROM days
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY cliente_id ORDER BY fecha_orden) AS run
    FROM marked
), runs AS (
    SELECT cliente_id, CAST(run AS INTEGER) AS version,
        state[1] AS tipo_cliente, state[2] AS departamento,
        last(nombre_cliente ORDER BY fecha_orden) AS nombre_cliente,
        last(num_documento ORDER BY fecha_orden) AS num_documento,
        min(fecha_orden) AS valid_from, CAST(sum(n) AS BIGINT) AS purchases
    FROM numbered GROUP BY ALL
)
SELECT * EXCLUDE (purchases),
    lead(valid_from) OVER (PARTITION BY cliente_id ORDER BY version) AS valid_to, purchases
FROM runs
