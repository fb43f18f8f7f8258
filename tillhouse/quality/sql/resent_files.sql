WITH texts AS (
    SELECT 'store' AS feed, * FROM store_files
    UNION ALL BY NAME
    SELECT 'online' AS feed, * FROM online_files
    UNION ALL BY NAME
    SELECT 'detail' AS feed, * FROM detail_files
)
SELECT feed, file_path,
    first(file_path) OVER (PARTITION BY feed, file_text ORDER BY received_at, file_path) AS original,
    bronze_rows AS repeated_rows
FROM texts JOIN {{file_intake_check}} USING (feed, file_path)
QUALIFY original <> file_path
