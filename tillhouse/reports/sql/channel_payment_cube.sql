SELECT CAST(grouping(tipo_compra, tipo_cliente, metodo_pago) AS INTEGER) AS rolled_up,
    tipo_compra, tipo_cliente, metodo_pago,
    count(*) AS invoices,
    count(*) FILTER (estado = 'Cancelado') AS cancelled,
    cancelled / invoices AS cancel_rate,
    coalesce(sum(amount) FILTER (estado <> 'Cancelado'), 0) AS amount,
    count(DISTINCT cliente_id) AS customers
FROM {{invoice_totals}}
GROUP BY CUBE (tipo_compra, tipo_cliente, metodo_pago)
HAVING count(*) > 0
