SELECT *, {{order_date: raw}} AS cleaned FROM {{purchase_values: fecha_orden}}
