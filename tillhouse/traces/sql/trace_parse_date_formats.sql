SELECT *, {{logistics_date: raw}} AS cleaned FROM {{purchase_values: fecha_envio, fecha_entrega}}
