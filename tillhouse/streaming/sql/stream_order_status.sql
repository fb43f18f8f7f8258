SELECT factura, estado, fecha_orden, dias_abierto + 14 AS dias_abierto,
    {{age_bucket: c.dias_abierto + 14}} AS grupo_dias_abierto,
    change_id, changed_at
FROM {{last_changes}} c
WHERE NOT deleted
