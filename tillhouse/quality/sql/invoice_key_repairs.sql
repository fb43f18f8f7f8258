WITH p AS (
    SELECT DISTINCT factura, regexp_replace(factura, '[^\p{L}\p{N}]', '', 'g') AS bare
    FROM {{purchases}}
), sole AS (
    SELECT * FROM p WHERE bare <> '' QUALIFY count(*) OVER (PARTITION BY bare) = 1
), orphans AS (
    SELECT factura, amount, regexp_replace(factura, '[^\p{L}\p{N}]', '', 'g') AS bare
    FROM {{lines}} ANTI JOIN p USING (factura)
)
SELECT orphans.factura AS line_factura, sole.factura AS purchase_factura,
    count(*) AS lines, sum(amount) AS amount
FROM orphans JOIN sole USING (bare)
WHERE NOT regexp_full_match(orphans.factura, '[A-Z0-9]+-[0-9]{1,18}')
    OR NOT regexp_full_match(sole.factura, '[A-Z0-9]+-[0-9]{1,18}')
GROUP BY ALL
