SELECT dias_abierto, count(*) AS row_count, grupo_dias_abierto FROM {{purchases}} GROUP BY ALL
