-- All lines with their product's median price, and whether their own price is far from it.
WITH l AS {{lines}},
medians AS (
    SELECT producto, {{median: price}} AS median_price
    FROM l WHERE producto <> '' AND isfinite(price) AND price > 0
    GROUP BY producto HAVING count(*) >= 5
)
SELECT *,
    coalesce(isfinite(price) AND price > 0 AND (price > 4 * median_price OR price < median_price / 4), false)
        AS is_outlier
FROM l LEFT JOIN medians USING (producto)
