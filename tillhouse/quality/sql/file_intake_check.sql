SELECT feed, file_path, status,
    CASE WHEN status NOT IN ('empty', 'invalid_json')
        THEN list_sort(list_filter(required, lambda name: NOT list_contains(names, name)))
    END AS missing_columns,
    CASE WHEN status NOT IN ('empty', 'invalid_json')
        THEN list_sort(list_distinct(list_filter(names, lambda name: NOT list_contains(required, name))))
    END AS extra_columns,
    CASE WHEN status = 'ok' THEN records ELSE 0 END AS bronze_rows
FROM {{landed_files}}
