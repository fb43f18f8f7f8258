SELECT document, CAST(sum(row_count) AS BIGINT) AS row_count, {{padded_document: document}} AS padded
FROM {{trace_split_code}}
GROUP BY document
