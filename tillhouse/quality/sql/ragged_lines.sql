SELECT feed, file_path, CAST(line_no AS BIGINT) AS line_no,
    CAST(first(len(fields)) OVER (PARTITION BY feed, file_path ORDER BY line_no) AS INTEGER)
        AS header_fields,
    CAST(len(fields) AS INTEGER) AS line_fields,
    line_text
FROM {{csv_lines}}
QUALIFY header_fields <> line_fields
