-- The profile of every text column of the table $input.
WITH text_columns AS (
    SELECT column_name FROM (DESCRIBE $input) WHERE column_type = 'VARCHAR'
), cells AS (
    SELECT *, true AS is_cell
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM $input)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT '$input' AS table_name, column_name,
    count(is_cell) AS row_count,
    count(is_cell) - count(value) AS nulls,
    count(*) FILTER (regexp_full_match(value, ' *')) AS blanks,
    count(*) FILTER (NOT regexp_full_match(value, ' *') AND (value LIKE ' %' OR value LIKE '% ')) AS padded,
    count(DISTINCT value) AS distinct_values,
    CAST(max(length(value)) AS INTEGER) AS max_length
FROM text_columns LEFT JOIN cells USING (column_name)
GROUP BY column_name
