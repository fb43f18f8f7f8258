SELECT tipo_compra, tipo_documento,
    count(*) AS purchases,
    count(DISTINCT cliente_id) AS customers,
    count(DISTINCT num_documento) AS documents,
    count(*) FILTER (num_documento IS NULL) AS missing,
    count(*) FILTER (length(trim(string_split(raw.cliente_code, '-')[2], ' ')) < 8) AS padded,
    count(*) FILTER (regexp_full_match(num_documento, '0+')) AS all_zeros,
    count(*) FILTER (NOT regexp_full_match(num_documento, '[0-9]*')) AS non_digit
FROM {{purchase_rules: feed_union_by_name}}
GROUP BY ALL
