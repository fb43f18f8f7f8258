-- Every data line and object: its number, the column names of its file and the values under them.
WITH files AS {{landed_files}},
objects AS (
    SELECT file_path, unnest(objects) AS object, generate_subscripts(objects, 1) AS record_no
    FROM {{json_documents}}
)
SELECT feed, file_path, status, names, list_transform(fields, lambda f: nullif(f, '')) AS cells,
    row_number() OVER (PARTITION BY feed, file_path ORDER BY line_no) AS record_no
FROM files JOIN {{csv_lines}} USING (feed, file_path)
WHERE NOT is_header
UNION ALL
SELECT feed, file_path, status, names,
    list_transform(raw_names, lambda name: json_extract_string(object, '/' || name)), record_no
FROM files JOIN objects USING (file_path)
WHERE feed = 'online'
