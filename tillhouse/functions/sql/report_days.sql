-- The days of the daily reports.
CAST(generate_series(DATE '2024-01-01', DATE '2025-06-16', INTERVAL 1 DAY) AS DATE[])
