SELECT * EXCLUDE (file_path, status, names), string_split(file_path, '/')[-1] AS nombre_archivo
FROM {{landed_detail_lines}}
WHERE status = 'ok'
