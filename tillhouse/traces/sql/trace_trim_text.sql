SELECT *, trim(raw, ' ') AS cleaned
FROM (
    {{purchase_values: vendedor, departamento, metodo_pago}}
    UNION ALL
    {{detail_values: categoria, subcategoria, producto}}
)
