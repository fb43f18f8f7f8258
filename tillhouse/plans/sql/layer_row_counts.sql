SELECT 'silver_purchases' AS table_name, count(*) AS row_count FROM {{silver_purchases}}
UNION ALL SELECT 'silver_details', count(*) FROM {{silver_details}}
UNION ALL SELECT 'gold_fact', count(*) FROM {{gold_fact}}
