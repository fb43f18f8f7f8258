-- The distinct raw values of the line columns listed in $input.
SELECT column_name, raw, count(*) AS row_count
FROM purchase_details UNPIVOT INCLUDE NULLS (raw FOR column_name IN ($input))
GROUP BY ALL
