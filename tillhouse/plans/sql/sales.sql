-- The fact rows that are not cancelled, with their order month and their amount in cents.
SELECT *, CAST(date_trunc('month', fecha_orden) AS DATE) AS month, {{cents: subtotal}} AS amount
FROM {{gold_fact}}
WHERE estado <> 'Cancelado'
