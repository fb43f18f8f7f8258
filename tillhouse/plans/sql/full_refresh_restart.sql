WITH bronze_p AS {{bronze_purchases}}, bronze_l AS {{bronze_details}},
silver_p AS (SELECT upper(trim(factura, ' ')) AS factura FROM bronze_p),
silver_l AS (SELECT upper(trim(factura, ' ')) AS factura FROM bronze_l)
SELECT 'bronze_purchases' AS table_name, count(*) AS row_count, count(DISTINCT factura) AS invoices
FROM bronze_p
UNION ALL SELECT 'bronze_details', count(*), count(DISTINCT factura) FROM bronze_l
UNION ALL SELECT 'silver_purchases', count(*), count(DISTINCT factura) FROM silver_p
UNION ALL SELECT 'silver_details', count(*), count(DISTINCT factura) FROM silver_l
UNION ALL SELECT 'gold_fact', count(*), count(DISTINCT factura) FROM silver_p JOIN silver_l USING (factura)
