WITH log AS (
    SELECT factura, changed_at, change_id, CASE WHEN deleted THEN 'Eliminado' ELSE estado END AS estado
    FROM {{changes}}
), marked AS (
    SELECT *, estado IS DISTINCT FROM lag(estado) OVER (PARTITION BY factura ORDER BY changed_at, change_id)
        AS starts
    FROM log
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY factura ORDER BY changed_at, change_id) AS run
    FROM marked
)
SELECT factura, CAST(run AS INTEGER) AS version, estado, min(changed_at) AS valid_from,
    lead(min(changed_at)) OVER (PARTITION BY factura ORDER BY run) AS valid_to,
    count(*) AS changes
FROM numbered
GROUP BY factura, run, estado
