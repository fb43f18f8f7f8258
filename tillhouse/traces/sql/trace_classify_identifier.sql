SELECT num_documento, count(*) AS row_count, tipo_documento FROM {{purchases}} GROUP BY ALL
