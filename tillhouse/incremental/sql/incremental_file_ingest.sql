WITH files AS (
    SELECT file_path, status = 'ok' AS accepted, records,
        first(file_path) OVER (PARTITION BY file_text ORDER BY received_at, file_path) AS original
    FROM detail_files JOIN {{landed_files}} USING (file_path)
    WHERE feed = 'detail'
)
SELECT file_path,
    CASE WHEN NOT accepted THEN 'rejected' WHEN original <> file_path THEN 'duplicate' ELSE 'loaded' END
        AS status,
    CASE WHEN status = 'duplicate' THEN original END AS duplicate_of,
    CASE WHEN status = 'loaded' THEN records ELSE 0 END AS rows_loaded
FROM files
