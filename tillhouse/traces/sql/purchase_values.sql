-- The distinct raw values of the purchase columns listed in $input.
SELECT column_name, raw, count(*) AS row_count
FROM {{feed_union_by_name}} UNPIVOT INCLUDE NULLS (raw FOR column_name IN ($input))
GROUP BY ALL
