SELECT *, 'Presencial' AS tipo_compra FROM store_purchases
UNION ALL BY NAME
SELECT
    * REPLACE (
        CAST(venta_id AS VARCHAR) AS venta_id,
        CAST(estado AS VARCHAR) AS estado,
        CAST(es_regalo AS VARCHAR) AS es_regalo),
    'Online' AS tipo_compra
FROM online_purchases
