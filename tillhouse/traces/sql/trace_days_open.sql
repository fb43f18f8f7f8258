SELECT estado, fecha_orden, count(*) AS row_count, dias_abierto FROM {{purchases}} GROUP BY ALL
