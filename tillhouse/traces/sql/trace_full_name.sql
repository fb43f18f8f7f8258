SELECT raw.nombres, raw.apellidos, count(*) AS row_count, nombre_cliente
FROM {{purchase_rules: feed_union_by_name}}
GROUP BY ALL
