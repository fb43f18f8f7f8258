SELECT *, {{capitalised: raw}} AS cleaned FROM {{purchase_values: nombres, apellidos}}
