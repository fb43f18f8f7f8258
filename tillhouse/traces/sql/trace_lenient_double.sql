SELECT *, {{real_number: raw}} AS cleaned FROM {{detail_values: precio_unitario}}
