SELECT cliente_code, count(*) AS row_count,
    {{whole_number: string_split(cliente_code, '-')[1]}} AS cliente_id,
    trim(string_split(cliente_code, '-')[2], ' ') AS document
FROM {{feed_union_by_name}}
GROUP BY cliente_code
