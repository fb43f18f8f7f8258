-- Each online file with its objects, which are null unless the file is made of objects.
WITH texts AS (
    SELECT file_path, regexp_replace(file_text, '^\x{FEFF}', '') AS text FROM online_files
), documents AS (
    SELECT *, CASE WHEN json_valid(text) THEN CAST(text AS JSON) END AS document FROM texts
), listed AS (
    SELECT file_path, text,
        CASE json_type(document)
            WHEN 'OBJECT' THEN [document]
            WHEN 'ARRAY' THEN json_extract(document, '$[*]')
        END AS objects
    FROM documents
)
SELECT file_path, NOT regexp_matches(text, '[^ \t-\r]') AS is_empty,
    CASE WHEN len(list_filter(objects, lambda o: json_type(o) IS DISTINCT FROM 'OBJECT')) = 0
        THEN objects
    END AS objects
FROM listed
