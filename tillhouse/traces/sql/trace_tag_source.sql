SELECT *, 'Presencial' AS tipo_compra FROM store_purchases
