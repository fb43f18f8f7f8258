SELECT * EXCLUDE (status, names)
FROM {{landed_detail_lines}}
WHERE status = 'header_mismatch' AND list_contains(names, 'factura')
