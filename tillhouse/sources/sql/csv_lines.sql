-- The non-blank lines of all CSV files, numbered within their file and split into fields.
WITH files AS (
    SELECT 'store' AS feed, ';' AS sep, file_path, file_text FROM store_files
    UNION ALL
    SELECT 'detail', '|', file_path, file_text FROM detail_files
), split AS (
    SELECT feed, sep, file_path,
        string_split(
            replace(regexp_replace(file_text, '^\x{FEFF}', ''), chr(13) || chr(10), chr(10)), chr(10)
        ) AS lines
    FROM files
), lines AS (
    SELECT feed, sep, file_path, unnest(lines) AS line_text, generate_subscripts(lines, 1) AS line_no
    FROM split
)
SELECT feed, file_path, line_no, line_text,
    line_no = min(line_no) OVER (PARTITION BY feed, file_path) AS is_header,
    list_transform(
        regexp_extract_all(line_text || sep, '("[^"]*"|[^' || sep || ']*)[' || sep || ']', 1),
        lambda field: regexp_replace(field, '^"(.*)"$', '\1')
    ) AS fields
FROM lines
WHERE regexp_matches(line_text, '[^ \t-\r]')
