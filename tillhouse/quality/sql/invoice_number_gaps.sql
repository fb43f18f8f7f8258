WITH numbers AS (
    SELECT DISTINCT split_part(factura, '-', 1) AS series,
        TRY_CAST(split_part(factura, '-', 2) AS BIGINT) AS number
    FROM {{purchases}}
    WHERE regexp_full_match(factura, '[A-Za-z0-9]+-[0-9]{1,18}')
)
SELECT series, number + 1 AS first_missing,
    lead(number) OVER (PARTITION BY series ORDER BY number) - 1 AS last_missing,
    last_missing - number AS missing
FROM numbers
QUALIFY missing > 0
