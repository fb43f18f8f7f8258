WITH attempts (attempt, received_before, null_percent) AS (
    VALUES (1, TIMESTAMP '2025-06-01', 5), (2, 'infinity', 0), (3, 'infinity', 5)
), files AS (
    SELECT 'store' AS feed, file_path, received_at FROM store_files
    UNION ALL SELECT 'online', file_path, received_at FROM online_files
    UNION ALL SELECT 'detail', file_path, received_at FROM detail_files
), bronze AS (
    SELECT attempt, if(feed = 'detail', 'details', 'purchases') AS side,
        {{landed_field: factura}} AS factura
    FROM {{landed_records}} JOIN files USING (feed, file_path)
    JOIN attempts ON received_at < received_before
    WHERE status = 'ok'
), silver AS (
    SELECT attempt, side, upper(trim(factura, ' ')) AS factura FROM bronze
), built AS (
    SELECT attempt, 'bronze_' || side AS table_name, factura FROM bronze
    UNION ALL SELECT attempt, 'silver_' || side, factura FROM silver
    UNION ALL SELECT attempt, 'gold_fact', factura
    FROM silver AS p JOIN silver AS l USING (attempt, factura)
    WHERE p.side = 'purchases' AND l.side = 'details'
), expected AS (
    SELECT *, unnest(['bronze_purchases', 'bronze_details', 'silver_purchases', 'silver_details',
        'gold_fact']) AS table_name
    FROM attempts
), counted AS (
    SELECT attempt, table_name, null_percent, count(built.attempt) AS row_count,
        count(built.attempt) - count(factura) AS null_invoices
    FROM expected LEFT JOIN built USING (attempt, table_name)
    GROUP BY ALL
), judged AS (
    SELECT * EXCLUDE (null_percent),
        bool_and(row_count > 0 AND 100 * null_invoices <= null_percent * row_count)
            OVER (PARTITION BY attempt) AS published
    FROM counted
)
SELECT *, max(attempt) FILTER (published) OVER so_far AS visible_attempt,
    arg_max(row_count, attempt) FILTER (published) OVER so_far AS visible_rows
FROM judged
WINDOW so_far AS (PARTITION BY table_name ORDER BY attempt)
