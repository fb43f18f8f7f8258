SELECT feed, raw_name, column_name, count(DISTINCT file_path) AS files,
    bool_and(list_contains(required, column_name)) AS expected
FROM (
    SELECT feed, file_path, required, unnest(raw_names) AS raw_name, unnest(names) AS column_name
    FROM {{landed_files}}
)
GROUP BY ALL
