WITH used AS (
    SELECT * FROM {{lines}}
    WHERE producto IS NOT NULL AND unidades > 0 AND isfinite(subtotal) AND subtotal > 0
), regular AS (
    SELECT producto, sum(subtotal) / sum(unidades) AS regular_price, avg(unidades) AS quantity
    FROM used WHERE oferta_id IS NULL GROUP BY producto
)
SELECT oferta_id, count(*) AS lines, count(DISTINCT producto) AS products,
    CAST(sum(unidades) AS BIGINT) AS units, count(quantity) AS compared_lines,
    sum(subtotal) FILTER (quantity IS NOT NULL) / sum(unidades * regular_price) AS price_index,
    sum(unidades) FILTER (quantity IS NOT NULL) / sum(quantity) AS units_index
FROM used LEFT JOIN regular USING (producto)
WHERE oferta_id IS NOT NULL
GROUP BY oferta_id
